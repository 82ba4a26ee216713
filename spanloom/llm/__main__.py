from spanloom.cli import main
from spanloom.llm import jobs
from spanloom.plans import catalog

if __name__ == "__main__":
    main(catalog=catalog.discover_jobs([jobs]))
