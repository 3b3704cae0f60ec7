"""Input table definitions for a training corpus."""

from starloom.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
EMBEDDINGS = InputTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)
