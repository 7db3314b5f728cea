"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = "an ber co dé er fu gen ha in jo kö le mi nor on pa qui re st ti".split()

# These names deliberately collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "row count size score shard Slot position copies target spans kept start end anchor major fingerprint identity "
    "token_ids decoded vector populations distance host fixed place draw weight data label"
).split() + ["a.b"]


def prose(seed, words=80):
    """Generate synthetic sentences, deterministic for a given seed."""
    rng, sentences = Random(str(seed)), []
    while words > 0:
        length = min(words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


def junk(seed, words=80):
    """Generate low-quality text by corrupting prose in one of four ways."""
    tokens = prose(seed, words).split()
    return [
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        " ".join(f"{word} {word}" for word in tokens),
    ][seed % 4]


def edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, ties, and duplicate rows and ids."""
    return [
        (-1, None, "en", "web"),
        (-2, "", "en", "web"),
        (-3, " \t\r\n\x0b\x0c", "en", "web"),
        (None, prose(-4), "en", "web"),
        (None, None, None, None),
        (-5, prose(-5), None, None),
        (-6, prose(-6, words=30_000), "en", "web"),
        (-7, "x" * 20_000, "en", "web"),
        *[(-8, prose(-8), "en", "web")] * 2,
        (-8, prose(-9), "en", "web"),
        (-10, "İß ǅ 損害 🌀\u00a0\u2028 e\u0301 \x00 \ufeff", "en", ""),
    ]


def documents(spark, rows):
    """Build a (doc_id, text, lang, source) DataFrame plus the clashing columns; lang and source are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, (*row, "en", "web"))) for row in rows],
        DOCUMENT_SCHEMA,
    )
    return with_clashing_columns(spark.createDataFrame(table))


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def assert_passed_through(row, *replaced_columns):
    """Assert that column names are unique and all clashing columns except the replaced ones are unchanged."""
    passthrough_columns = [
        name for name in CLASHING_COLUMNS if name.lower() not in replaced_columns
    ]
    assert len({name.lower() for name in row.__fields__}) == len(row)
    assert {row[name] for name in passthrough_columns} == {"mine"}
