"""Entry point for ``python -m threadmill.llm``."""

from threadmill.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
