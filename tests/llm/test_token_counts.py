import json
import random

import pytest
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.corpus import read_table, resolve_tokenizer_path
from playmart.llm.token_counts import count_tokens, load_vocabulary
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_VOCABULARY)


def reference_token_counts(rows, path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        tokens = tokenizer.encode(text or "", add_special_tokens=False)
        yield doc_id, len((text or "").encode()), len(tokens)


def test_token_counts_match_reference_without_shuffle(spark, datasets):
    counts_df = queries.document_token_counts(spark, datasets["medium"])
    expected = reference_token_counts(read_table(spark, datasets["medium"]).collect())
    assert_same_rows(counts_df.collect(), [(*row, row[2] > 512) for row in expected])
    assert "Exchange" not in get_physical_plan(counts_df)


def test_token_counts_match_reference_for_edge_cases_and_random_texts(spark):
    rng = random.Random(1)
    fragments = [*"    \n\n\t\r\x0b\x1c\x85\xa0   　aZé9²'.…«あ你🙂\U00011db0"]
    fragments += ["'s", "'ll", "the", "<|endoftext|>", "<|endoftext|", "2024"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4000)
    ]
    rows = make_edge_case_rows() + list(enumerate(random_texts, start=100))
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows)), load_vocabulary(TOKENIZER_PATH)
    )
    assert_same_rows(counts_df.collect(), reference_token_counts(rows))


def test_pre_tokenization_matches_reference_for_all_code_points():
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    pre_tokenizer = Tokenizer.from_file(TOKENIZER_PATH).pre_tokenizer
    pattern = load_vocabulary(TOKENIZER_PATH).pre_token
    for start in range(0, len(code_points), 4096):
        text = "".join(map(chr, code_points[start : start + 4097]))
        expected_spans = [span for _, span in pre_tokenizer.pre_tokenize_str(text)]
        assert [match.span() for match in pattern.finditer(text)] == expected_spans


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges(spark, tmp_path):
    spec = json.loads(Tokenizer.from_file(TOKENIZER_PATH).to_str()) | {
        "added_tokens": []
    }
    spec["model"]["vocab"] = {
        s: n for n, s in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    spec["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (path := tmp_path / "tiny.json").write_text(json.dumps(spec))
    vocabulary = load_vocabulary(str(path))
    assert vocabulary.whole_tokens == {"a", "b", "c", "bc", "ab"}
    assert count_tokens(documents(spark, ["abc"]), vocabulary).first().n_tokens == 2


def test_rejects_vocabulary_with_normalizer():
    with pytest.raises(ValueError):
        load_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_handles_empty_input_and_null_text(spark):
    assert (
        count_tokens(documents(spark, []), load_vocabulary(TOKENIZER_PATH)).count() == 0
    )
    assert tuple(
        count_tokens(documents(spark, [None]), load_vocabulary(TOKENIZER_PATH)).first()
    ) == (0, 0, 0)
