"""Command-line entry point for corpus queries: ``python -m airside.llm QUERY DATA_DIR [options]``."""

from airside.cli import get_module_jobs, main
from airside.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
