"""Synthetic test documents: generated text and edge-case rows."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trendlens.llm.corpus import DOCUMENT_SCHEMA, LABEL_SCHEMA

SYLLABLES = {
    "en": "th e an in er on st ing ly wh".split(),
    "de": "sch ein ung keit ä ö ü ch ver tz".split(),
    "fr": "é è eau que ou ment ç oi ier aux".split(),
}
STOP_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "die", "und"],
    "fr": ["le", "de", "et"],
}

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """
    id key doc copy position bucket start count hash content first lines rest origin block tokens
    size left cutoff draw serial word label least leader Component odd.name
""".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, num_words=60, lang="en", per_line=12):
    """Generate lines of pseudo-words mixed with a few real stop words."""
    rng = random.Random(f"{seed} {lang}")

    def random_word():
        pseudo_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        return rng.choice(STOP_WORDS[lang]) if rng.random() < 0.2 else pseudo_word

    sampled_words = [random_word() for _ in range(num_words)]
    lines = [
        " ".join(sampled_words[i : i + per_line]) for i in range(0, num_words, per_line)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def doc(doc_id, text, lang="en", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts):
    return [doc(doc_id, text) for doc_id, text in enumerate(texts)]


def edge_case_documents():
    """Return edge-case document rows.

    Covers nulls in every column, blank and very long texts, special characters, and duplicate rows
    and ids.
    """
    return [
        doc(1, None, None, None),
        doc(2, ""),
        doc(3, " \t\r\n\x0b\x0c \n"),
        doc(4, "one"),
        doc(5, " Two  WORDS\n", source=None),
        doc(6, "ÄÖÜ İstanbul ΟΔΟΣ é a b c d \x00 \x1c 漢字 🙂🙂 it's <|endoftext|>"),
        doc(7, "12345 !!! 678", None),
        doc(8, generate_text("long", 160_000, per_line=400), source="books"),
        doc(-9, generate_text("twin")),
        doc(10, generate_text("twin"), source="books"),
        *[doc(11, generate_text("repeated row"))] * 3,
        doc(12, generate_text("one id"), source=""),
        doc(12, generate_text("two texts", lang="de"), "de"),
        doc(None, generate_text("no id")),
        doc(None, generate_text("no id either", lang="fr"), "fr"),
        doc(2**63 - 2, "a\r\nb\r\n" * 30),
    ]


def documents(spark, rows):
    return spark.createDataFrame(
        _to_arrow_table(rows, DOCUMENT_SCHEMA), DOCUMENT_SCHEMA
    ).repartition(3)


def with_clashing_columns(docs):
    return docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def has_clashing_columns(df):
    """Return whether the columns added by ``with_clashing_columns`` are unchanged."""
    distinct_rows = (
        df.select(*[f"`{name}`" for name in CLASHING_COLUMNS]).distinct().collect()
    )
    return [list(row) for row in distinct_rows] == [CLASHING_COLUMNS]


def write_data_folder(folder, docs=(), labels=()):
    pq.write_table(
        _to_arrow_table(docs, DOCUMENT_SCHEMA), Path(folder) / "documents.parquet"
    )
    pq.write_table(
        _to_arrow_table(labels, LABEL_SCHEMA), Path(folder) / "labels.parquet"
    )
    return str(folder)


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
