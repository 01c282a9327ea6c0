"""Small synthetic corpora and reference implementations for the tests."""

import random
import re

import duckdb

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = "doc row group kept size rank lane shard fingerprint keep words offset copy _key _salt"


def documents(spark, rows):
    """Build a documents DataFrame from row tuples or texts, using each text's index as its ID."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CLASHING_COLUMNS.split(), "a.b"])
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words=120):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "an ber co da el fi go ha in jo ku la mé no or pa qui ra su ti".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_edge_case_rows():
    """Return rows covering nulls, empty and huge texts, unusual whitespace and duplicate rows/IDs."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\v\f ", None),
        (None, generate_text("no id"), "b"),
        (None, generate_text("no id either"), None),
        (None, None, None),
        (4, generate_text("twice"), "a"),
        (4, generate_text("twice"), "a"),
        (5, generate_text("one of two"), "b"),
        (5, generate_text("two of two"), "b"),
        (6, generate_text("long", 60_000), "é"),
        (7, "x" * 50_000, "Z"),
        (8, "No break   ÉCOLE\x1f 你好，世界 🙂🙂 \x00 ▁ \u0085 end\n\n", ""),
        (-(2**63), "  One ", "a"),
        (2**63 - 1, "one\n", "a"),
    ]


def run_sql_on_documents(sql, docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        return conn.execute(sql).fetchall()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
