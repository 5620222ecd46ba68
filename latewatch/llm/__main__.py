from latewatch.cli import main
from latewatch.llm.queries import QUERIES

if __name__ == "__main__":
    main(jobs=(), queries=QUERIES)
