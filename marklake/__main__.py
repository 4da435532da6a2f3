"""CLI entry point for ``python -m marklake``."""

from marklake.cli import main

raise SystemExit(main())
