"""Helpers for building small test corpora. All text is synthetic."""

import random
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from skuloom.llm.corpus import CORPUS_SCHEMAS
from skuloom.llm.queries import TOKENIZER_NAME
from skuloom.llm.tokenizer import TokenizerFile
from tests.support import make_arrow_table, make_df

# Column names that collide with the operators' internal temporary columns.
CLASHING_COLUMNS = (
    "key row digest count site lines dropped cleaned block gram n perplexity keep point root leader spans "
    "matches start end anchor shard sections pieces leftover n_bytes score _key _salt a.b"
).split()


def generate_prose(
    seed, n_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "vé")
):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


def make_documents(*texts, **overrides):
    """Build one document record per text, with sequential IDs starting at 1."""
    common_fields = {"lang": "en", "source": "site", **overrides}
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": text and len(text) or 0,
            **common_fields,
        }
        for doc_id, text in enumerate(texts, 1)
    ]


def make_edge_case_documents():
    """Build records covering nulls in every column, blank, Unicode and very long texts, and duplicate IDs and rows."""
    texts = [
        None,
        "",
        " \n\t ",
        "!?",
        "word",
        "Zażółć 漢字 🙂\0 ÀB c\r\n",
        generate_prose(1, 40_000),
        "a" * 30_000,
        generate_prose(2, 90),
    ]
    records = make_documents(*texts)
    return [
        *records,
        records[-1],
        {**records[-1], "text": generate_prose(3, 90)},
        {
            "doc_id": None,
            "text": generate_prose(4, 90),
            "lang": None,
            "source": None,
            "n_chars": None,
        },
        {"doc_id": None, "text": None, "lang": None, "source": None, "n_chars": None},
        {**records[0], "doc_id": -(2**63), "text": generate_prose(5, 90)},
    ]


def table(spark, name, records):
    """Build a multi-partition DataFrame with the schema of the named corpus table."""
    return make_df(spark, CORPUS_SCHEMAS[name], records).repartition(3)


def documents(spark, records):
    """Build a documents DataFrame with ``CLASHING_COLUMNS`` added to expose column name collisions."""
    return table(spark, "documents", records).select(
        "*", *(lit(name).alias(name) for name in CLASHING_COLUMNS)
    )


def assert_extra_columns_preserved(result_df, source_df):
    """Assert that the result has the source schema and that the ``CLASHING_COLUMNS`` values are unchanged."""
    assert result_df.dtypes == source_df.dtypes
    assert all(
        row[name] == name for row in result_df.collect() for name in CLASHING_COLUMNS
    )


def write_corpus(folder, **tables):
    """Write the corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql)).to_pylist()


@cache
def plain_tokenizer(name=TOKENIZER_NAME):
    """Load the named tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(TokenizerFile.named(name).path)


def find_hamming_components(fingerprints, radius):
    """Compute each fingerprint's connected component (a set of indices) and neighbour count by brute force."""
    neighbours = [
        [
            j
            for j, b in enumerate(fingerprints)
            if ((a ^ b) % 2**64).bit_count() <= radius
        ]
        for a in fingerprints
    ]
    components = {}
    for start in range(len(fingerprints)):
        component = set()
        stack = [] if start in components else [start]
        while stack:
            if (node := stack.pop()) not in component:
                component.add(node)
                components[node] = component
                stack += neighbours[node]
    return [
        (components[node], len(neighbours[node]) - 1)
        for node in range(len(fingerprints))
    ]


def make_clustered_fingerprints(seed):
    """Generate distinct signed fingerprints: singletons, small clusters, a long chain and one dense cluster."""
    rng = random.Random(seed)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    values = [
        0,
        2**64 - 1,
        *centres,
        *(
            flip_bits(centre, rng.randint(1, 6))
            for centre in centres[:100]
            for _ in range(2)
        ),
    ]
    values += [flip_bits(centres[0], rng.randint(1, 5)) for _ in range(300)]
    for _ in range(40):
        values.append(flip_bits(values[-1], 3))
    return sorted({(value ^ 2**63) - 2**63 for value in values})
