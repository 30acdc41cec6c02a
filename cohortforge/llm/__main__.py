"""``python -m cohortforge.llm NAME DATA_DIR OUT_DIR`` runs one corpus query and writes its result as Parquet."""

import argparse
import os

from cohortforge.llm import queries
from cohortforge.session import LOCAL_DIR_ENV_VAR, build_session

JOBS = (
    queries.exact_copies,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.document_languages,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.license_report,
    queries.page_texts,
    queries.source_mix,
    queries.packed_pieces,
)

if __name__ == "__main__":
    by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "cohortforge.llm", description="Apply one operator to a corpus."
    )
    parser.add_argument(
        "name", choices=by_name, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet or pages.parquet"
    )
    parser.add_argument(
        "out_dir", help="gets a table of the same name, which must not exist yet"
    )
    arguments = parser.parse_args()
    os.environ.setdefault(LOCAL_DIR_ENV_VAR, f"{arguments.out_dir}/scratch")
    by_name[arguments.name](build_session(), arguments.data_dir).write.parquet(
        f"{arguments.out_dir}/{arguments.name}"
    )
