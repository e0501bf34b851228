"""CLI entry point for the corpus jobs: `python -m dinescope.llm JOB FOLDER`."""

from dinescope.cli import main
from dinescope.llm import queries

JOBS = (
    queries.rule_verdicts,
    queries.perplexity_verdicts,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.packed_documents,
    queries.language_model_scores,
    queries.predicted_languages,
    queries.nearest_embeddings,
    queries.stored_token_digests,
)

if __name__ == "__main__":
    raise SystemExit(main(jobs={job.__name__: job for job in JOBS}))
