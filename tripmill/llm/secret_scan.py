"""Secret detection and redaction using only DataFrame operations.

A high-recall regex extracts candidates, and a random forest trained on labelled findings filters out false positives
such as checksums, identifiers and placeholders. The forest is stored as arrays and evaluated by one small column
expression, so texts are scored and redacted without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.steps import constant_array, corpus_steps
from tripmill.session import materialize

REDACTED = "[REDACTED]"
CONTEXT_CHARS = 40
TREE_DEPTH = 10

_FINDING_COLUMNS = ("value", "before", "after", "path")

# Key prefixes used by well-known services.
KEY_PREFIXES = r"(?:A[KS]IA(?=[A-Z0-9]{16})|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|eyJ)"

# Matches a private key block, a key with a known prefix, an assigned value, or a long token with a digit or mixed case.
CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?=[!-~]{8})(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
    rf"|{KEY_PREFIXES}[\w-]{{16,}}+(?:\.[\w-]{{8,}}+){{0,2}}"
    r"""|(?<=[=:][ \t]{0,2}["']?)(?![/=])[!-~&&[^"'`,;()\[\]]]{8,}+"""
    r"|(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++={0,2})"
)

# Keyword and path patterns used as features. The forest learns how each one affects the prediction.
_SECRET_WORDS = "passw(?:or)?d|passphrase|pwd|secret|token|key|credentials?|auth|bearer"
_BENIGN_WORDS = r"commit|sha\d*|md5|checksum|digest|hash|etag|uuid|(?<![a-z])id|version|revision|integrity|public"
_PLACEHOLDER_WORDS = r"example|sample|dummy|placeholder|changeme|your|xxxx|\*{4}|[<{]"
_BENIGN_PATHS = r"test|example|fixture|docs?/|\.md$|lock|\.sum$"
_CONFIG_PATHS = r"\.env|config|settings|secret|credential|\.ya?ml$|\.ini$|\.pem$"

# Character class transitions between adjacent characters. Random keys switch class often; words rarely do.
_TRANSITIONS = (
    r"[a-z](?=[A-Z])",
    r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
    r"[a-z](?=[a-z])",
    r"[A-Z](?=[A-Z])",
    r"\d(?=\d)",
    r"[\W_](?=.)",
    r"(.)(?=\1)",
)


class TreeNode(NamedTuple):
    """A decision tree split: go to node index ``below`` if ``feature`` is at most ``limit``, otherwise to ``above``."""

    feature: int
    limit: float
    below: int
    above: int


# Leaf nodes shared by all trees. A leaf's index is its prediction: 0 for a false positive and 1 for a secret.
_LEAVES = (TreeNode(0, 0.0, 0, 0), TreeNode(0, 0.0, 1, 1))


@dataclass(frozen=True)
class SecretFilter:
    """A trained secret classifier: its vocabulary, the ``nodes`` of all trees, and the indices of their ``roots``."""

    dictionary: tuple[str, ...]
    nodes: tuple[TreeNode, ...]
    roots: tuple[int, ...]

    def rate(self, findings: DataFrame) -> DataFrame:
        """Add the ``probability`` that each finding (``value``, ``before``, ``after``, ``path``) is a secret."""
        features = _extract_features(*map(F.col, _FINDING_COLUMNS), self.dictionary)
        rows = findings.drop("probability").select(
            F.struct("*").alias("row"), F.array(features).alias("each")
        )
        return rows.select("row.*", self.votes("each")[0].alias("probability"))

    def votes(self, features_col: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature array in ``features_col``."""
        feature_ids, thresholds, left, right = map(
            constant_array, zip(*self.nodes), ("int", "double", "int", "int")
        )
        roots = constant_array(self.roots, "int")
        levels = F.sequence(F.lit(1), F.lit(TREE_DEPTH))

        def predict_probability(features: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                child = F.when(
                    features[feature_ids[node]] <= thresholds[node], left[node]
                ).otherwise(right[node])
                return F.when(node < len(_LEAVES), node).otherwise(child)

            votes = F.aggregate(
                roots,
                F.lit(0),
                lambda acc, root: acc + F.aggregate(levels, root, descend),
            )
            return votes / len(self.roots)

        return F.transform(features_col, predict_probability)


def fit_secret_filter(
    findings: DataFrame,
    max_findings: int = 50_000,
    vocab_size: int = 2000,
    trees: int = 25,
) -> SecretFilter:
    """Train a classifier on findings with ``value``, ``before`` and ``after`` context, ``path`` and ``is_secret``.

    Rows with a null value or label are dropped, then at most ``max_findings`` are sampled by hash. The sample must
    contain both classes. The vocabulary consists of the most frequent context words.
    """
    with corpus_steps(findings.sparkSession):
        labelled = findings.select(*_FINDING_COLUMNS, "is_secret").dropna(
            subset=["value", "is_secret"]
        )
        sample = materialize(
            labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
        )
        if sample.agg(F.min("is_secret") != F.max("is_secret")).first()[0] is not True:
            raise ValueError(
                "The findings must include both secrets and false positives."
            )

        words = sample.select(
            F.explode(_words(F.concat_ws(" ", "before", "after"))).alias("word")
        )
        frequent_words = (
            words.groupBy("word")
            .count()
            .filter("count > 1")
            .orderBy(F.desc("count"), "word")
        )
        dictionary = tuple(
            row.word for row in frequent_words.limit(vocab_size).collect()
        )

        features = array_to_vector(
            _extract_features(*map(F.col, _FINDING_COLUMNS), dictionary)
        )
        train_df = materialize(
            sample.select(
                features.alias("features"),
                F.col("is_secret").cast("int").alias("label"),
            )
        )
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=TREE_DEPTH, minInstancesPerNode=2, seed=0
        )
        forest = classifier.fit(train_df)
    nodes = list(_LEAVES)
    roots = tuple(
        _add_tree(nodes, iter(tree.toDebugString.splitlines()[1:]))
        for tree in forest.trees
    )
    return SecretFilter(dictionary, tuple(nodes), roots)


def find_secrets(
    documents: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per secret with ``doc_id``, ``start``, ``length``, ``probability`` and ``sha256``.

    ``start`` is a zero-based code point offset. The secret itself is not included in the output. ``path_col`` names
    the nullable column holding each document's source path. Null and empty texts produce no rows, and duplicate
    input rows produce duplicate findings. Other columns are ignored.
    """
    candidate_docs = documents.select("doc_id", "text", path_col).filter(
        F.col("text").rlike(CANDIDATE_PATTERN)
    )
    exploded = _score_candidates(candidate_docs, model, path_col).select(
        "document.doc_id",
        F.xxhash64("document.text").alias("text_hash"),
        F.posexplode_outer(F.arrays_zip("values", "gaps", "votes")).alias(
            "place", "found"
        ),
    )
    candidates = exploded.groupBy(
        "doc_id",
        "text_hash",
        "place",
        F.length("found.gaps").alias("gap"),
        F.length("found.values").cast("long").alias("length"),
        F.sha2("found.values", 256).alias("sha256"),
        F.col("found.votes").alias("probability"),
    ).count()

    # Duplicates are counted, not shuffled. Those with different paths share a position, so advance the offset once.
    text_window = Window.partitionBy("doc_id", "text_hash").orderBy("place")
    advance = F.when(
        ~F.lag("place").over(text_window).eqNullSafe(F.col("place")),
        F.col("gap") + F.col("length"),
    )
    start = F.sum("advance").over(text_window) - F.col("length")
    with_offsets = candidates.withColumn("advance", advance).withColumn("start", start)
    secrets = with_offsets.filter(F.col("probability") >= threshold).withColumn(
        "copy", F.expr("explode(sequence(1, count))")
    )
    return secrets.select("doc_id", "start", "length", "probability", "sha256")


def redact_secrets(
    documents: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``REDACTED``, preserving all rows, other columns and nulls."""
    replacements = F.zip_with(
        "values",
        "votes",
        lambda value, score: F.when(score >= threshold, REDACTED).otherwise(value),
    )
    redacted_text = F.array_join(
        F.zip_with(
            "gaps", replacements, lambda gap, value: F.concat_ws("", gap, value)
        ),
        "",
    )
    document = F.col("document").withField(
        "text", F.coalesce(redacted_text, "document.text")
    )
    return (
        _score_candidates(documents, model, path_col)
        .select(document.alias("document"))
        .select("document.*")
    )


def _score_candidates(
    documents: DataFrame, model: SecretFilter, path_col: str
) -> DataFrame:
    """Return each ``document`` with any candidate ``values``, their ``votes``, and the text around them (``gaps``)."""
    values = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col(path_col).alias("path"),
        values.alias("values"),
    )
    rows = rows.withColumn(
        "gaps",
        F.when(F.size("values") > 0, F.split("document.text", CANDIDATE_PATTERN)),
    )

    def featurize(value: Column, index: Column) -> Column:
        return _extract_features(
            value,
            F.col("gaps")[index],
            F.col("gaps")[index + 1],
            F.col("path"),
            model.dictionary,
        )

    return rows.withColumn("each", F.transform("values", featurize)).withColumn(
        "votes", model.votes("each")
    )


def _extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: tuple[str, ...],
) -> Column:
    length = F.greatest(F.length(value), F.lit(1))
    before = F.right(before, F.lit(CONTEXT_CHARS))
    after = F.left(after, F.lit(CONTEXT_CHARS))
    known_words = F.filter(
        _words(value),
        lambda word: F.array_contains(F.split(F.lit(" ".join(dictionary)), " "), word),
    )
    features = [
        length,
        *(
            F.regexp_count(value, F.lit(transition)) / length
            for transition in _TRANSITIONS
        ),
        F.length(F.array_join(known_words, "")) / length,
        value.rlike(f"^(?:{KEY_PREFIXES}|-----BEGIN)"),
        value.rlike(f"(?i){_PLACEHOLDER_WORDS}"),
        path.rlike(f"(?i){_BENIGN_PATHS}"),
        path.rlike(f"(?i){_CONFIG_PATHS}"),
        before.rlike(rf"(?i)(?:{_SECRET_WORDS})\W{{0,6}}\z|://[^\s:/]+:\z"),
        before.rlike(rf"(?i)(?:{_BENIGN_WORDS})(?:\W?key|_key)?\W{{0,6}}\z"),
        before.rlike(f"(?i){_SECRET_WORDS}"),
        before.rlike(r"""[=:]\s*["']?\z"""),
        after.rlike(f"(?i){_SECRET_WORDS}"),
        after.rlike(r"^(?:@|\.[a-z]{2,4}\b)"),
    ]
    return F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))


def _words(text: Column) -> Column:
    """Extract lowercased words of three or more letters, splitting on camelCase boundaries."""
    return F.transform(
        F.regexp_extract_all(text, F.lit("[A-Za-z][a-z]{2,}|[A-Z]{3,}"), 0),
        lambda word: F.lower(word),
    )


def _add_tree(nodes: list[TreeNode], lines: Iterator[str]) -> int:
    """Parse a tree from the lines of its Spark ML debug string, append it to ``nodes``, and return its root index."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return round(float(line.split()[1]))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _add_tree(nodes, lines)
    _ = next(lines)
    right = _add_tree(nodes, lines)
    nodes.append(TreeNode(int(feature), float(threshold), left, right))
    return len(nodes) - 1
