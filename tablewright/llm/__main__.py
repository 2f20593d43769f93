"""CLI entry point for the corpus jobs: `python -m tablewright.llm --help`."""

from tablewright.cli import main
from tablewright.llm import jobs

CLI_JOBS = (
    jobs.document_shards,
    jobs.simhash_groups,
    jobs.repeated_passages,
    jobs.nearest_embeddings,
    jobs.packed_documents,
    jobs.toxicity_scores,
    jobs.chat_perspectives,
    jobs.token_counts,
    jobs.bpe_round_trip,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in CLI_JOBS})
