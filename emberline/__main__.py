"""Entry point for ``python -m emberline``."""

from emberline.cli import main

raise SystemExit(main())
