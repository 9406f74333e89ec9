"""Small synthetic text corpora and related test helpers."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ko ku ta to tu ki te ak ot".split(),
    "bb": "él mé ré lè sé ou eu ai mi ru".split(),
    "cc": "ба во ги до жу зе ли мо ны пу".split(),
}
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "count row key node root group token score kept shard slot offset start end length ids words "
    "document secrets licenses label turn part pool piece lang_pred decoded sequence_id Text2"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, lang="aa"):
    """Generate random words in one of the synthetic languages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def words(text, lower=False):
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12345 !!! 678",
    "Ünï ÇÖDÉ 😀😀 漢字 a b c é \x00 nul İ ß",
    "it's <|endoftext|> and <|ENDOFTEXT|> <s> </s>",
    "same line\nsame line\n\n \nsame line\r\nother",
    "  Two   spaces,\ttabs\n\nand ends.  ",
    "w" * 5_000,
    generate_text("long", 60_000),
]


def make_edge_case_rows():
    """Return rows covering edge-case texts, duplicate rows, a duplicate ID and null IDs."""
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (100, generate_text("twice", 40), "aa")
    rows += [
        duplicate,
        duplicate,
        (100, generate_text("other", 30, "bb"), "bb"),
        (101, duplicate[1], None),
    ]
    return rows + [(None, generate_text("no id", 25), None), (None, None, None)]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts or (doc_id, text[, lang]) tuples."""
    return create_df(spark, DOCUMENTS_SCHEMA, _complete_document_rows(rows))


def write_corpus(folder, rows, labels=()):
    """Write documents and (doc_id, quality, toxic) labels as Parquet; return the folder path."""
    long_type, string_type = pa.int64(), pa.string()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": string_type,
            "lang": string_type,
            "source": string_type,
            "n_chars": long_type,
        },
        "labels": {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
    }
    for (name, columns), table_rows in zip(
        schemas.items(), (_complete_document_rows(rows), labels)
    ):
        records = [dict(zip(columns, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def with_conflicting_columns(docs_df):
    """Add columns with collision-prone names, each set to the literal 'extra'."""
    return docs_df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"]]
    )


def read_corpus_texts(folder):
    """Read the texts in a corpus folder, keyed by document ID."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def uses_python_worker(df):
    """Return whether the query plan contains a Python, pandas or Arrow operator."""
    return bool(re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString()))


def _complete_document_rows(rows):
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return [
        (*(*row, None)[:3], None, None if row[1] is None else len(row[1]))
        for row in rows
    ]
