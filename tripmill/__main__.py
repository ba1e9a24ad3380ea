"""Entry point for ``python -m tripmill`` and ``spark-submit``."""

from tripmill.cli import main

raise SystemExit(main())
