from cohortcast.cli import main
from cohortcast.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS})
