"""Command-line interface: ``python -m orderloom.llm QUERY DATA_DIR TARGET``."""

import argparse
from collections.abc import Sequence

from orderloom.llm import queries
from orderloom.session import session_builder

_QUERIES = {
    query.__name__: query
    for query in (
        queries.document_languages,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.personal_data,
        queries.near_duplicates,
        queries.similar_embeddings,
        queries.token_round_trip,
        queries.packed_sequences,
        queries.archived_pages,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a predefined query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="orderloom.llm", description=main.__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("data_dir", help="the folder with the corpus's tables")
    parser.add_argument("target", help="a new folder for the result")
    options = parser.parse_args(arguments)
    result = _QUERIES[options.query](session_builder().getOrCreate(), options.data_dir)
    result.write.parquet(options.target)


if __name__ == "__main__":
    main()
