import mmap
from pathlib import Path

from tripmill.llm.steps import corpus_steps

BLOCK_BYTES = 100_000


def test_corpus_steps_releases_freed_native_memory_to_os_on_exit(spark):
    jvm = spark.sparkContext._jvm
    platform = jvm.org.apache.spark.unsafe.Platform
    statm_path = f"/proc/{jvm.java.lang.ProcessHandle.current().pid()}/statm"

    def get_rss_bytes():
        return int(Path(statm_path).read_text().split()[1]) * mmap.PAGESIZE

    with corpus_steps(spark):
        blocks = [platform.allocateMemory(BLOCK_BYTES) for _ in range(2000)]
        # Keep some blocks allocated to fragment the heap, so the allocator cannot trim it automatically.
        retained_blocks = blocks[::20]
        for block in set(blocks) - set(retained_blocks):
            platform.setMemory(block, 1, BLOCK_BYTES)
            platform.freeMemory(block)
        rss_before = get_rss_bytes()
    released_bytes = rss_before - get_rss_bytes()
    for block in retained_blocks:
        platform.freeMemory(block)
    assert released_bytes > len(blocks) * BLOCK_BYTES / 2
