"""`python -m cohortlens.llm`: run a corpus report from the command line."""

from cohortlens.cli import main

if __name__ == "__main__":
    main(package_names=["cohortlens.llm"])
