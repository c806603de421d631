"""DuckDB reference queries for some corpus jobs. They compare all pairs, so they are only suitable for samples."""

from importlib import resources

_FOLDER = resources.files(__package__) / "sql"

NEAR_DUPLICATES_SQL = (_FOLDER / "near_duplicates.sql").read_text("utf-8")
TOP_SCORING_EMBEDDINGS_SQL = (_FOLDER / "top_scoring_embeddings.sql").read_text("utf-8")
