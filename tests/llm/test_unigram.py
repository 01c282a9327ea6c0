import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from playmart.llm import queries
from playmart.llm.corpus import read_table, resolve_tokenizer_path
from playmart.llm.double_array import SEPARATOR, DoubleArray
from playmart.llm.unigram import decode, encode, load_model
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

TOKENIZER_PATH = resolve_tokenizer_path(queries.PIECE_MODEL)


def mixed_texts():
    rng = random.Random(0)
    fragments = [*"    \n\taeinrst.é9你𠜎🙂\x00", "the", "ing", "<s>", "<0x41>"]
    return [generate_text(n, 12) for n in range(100)] + [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(600)
    ]


def best_score(text, piece_scores):
    """Return the optimal segmentation score by trying every piece at every position."""
    unknown_score = min(piece_scores.values()) - 10
    prefix_scores = [0.0]
    for end in range(1, len(text) + 1):
        candidates = [
            prefix_scores[start] + piece_scores.get(text[start:end], -np.inf)
            for start in range(end - 1)
        ]
        prefix_scores.append(
            max(
                [
                    *candidates,
                    prefix_scores[-1] + piece_scores.get(text[end - 1], unknown_score),
                ]
            )
        )
    return prefix_scores[-1]


def test_trie_lookup_matches_brute_force_at_every_position():
    rng = random.Random(0)
    keys = {bytes(rng.choices(b"\x00ab\xc3", k=rng.randint(1, 6))) for _ in range(400)}
    key_ids = {key: i for i, key in enumerate(keys)}
    data = bytes([*rng.choices(b"\x00abz\xc3\xff", k=3000), SEPARATOR])
    matches = zip(*DoubleArray.build(key_ids).matches(np.frombuffer(data, np.uint8)))
    spans = [(start, start + n) for start in range(len(data)) for n in range(1, 7)]
    assert sorted(matches) == [
        (a, b, key_ids[data[a:b]]) for a, b in spans if data[a:b] in key_ids
    ]


def test_encode_finds_optimal_segmentation():
    model = load_model(TOKENIZER_PATH)
    texts = mixed_texts()
    normal_piece_ids = np.unique(model.trie.value)[1:].tolist()
    piece_scores = {
        model.surfaces[n].as_py().decode(): model.scores[n] for n in normal_piece_ids
    }
    scores_by_id = model.scores.copy()
    scores_by_id[model.byte_ids] = np.where(
        np.arange(256) >> 6 == 2, 0, min(piece_scores.values()) - 10
    )
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        assert scores_by_id[ids].sum() == pytest.approx(
            best_score(text and f" {text}", piece_scores)
        )


def test_token_ids_match_sentencepiece_for_unigram_model(tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    spec = model_pb2.ModelProto.FromString(
        SentencePieceProcessor(TOKENIZER_PATH).serialized_model_proto()
    )
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    # Sums of these synthetic scores are exact in float32, so both encoders break ties identically.
    for piece, score in zip(spec.pieces, load_model(TOKENIZER_PATH).scores):
        piece.score = round(score * 64) / 64
    (path := tmp_path / "unigram.model").write_bytes(spec.SerializeToString())
    actual = load_model(str(path)).encode(pa.array(mixed_texts())).to_pylist()
    assert actual == SentencePieceProcessor(str(path)).encode(mixed_texts())


def test_piece_encodings_round_trip_and_decode_with_sentencepiece(spark, datasets):
    encoded_df = queries.piece_encodings(spark, datasets["medium"])
    rows = encoded_df.join(read_table(spark, datasets["medium"]), "doc_id").collect()
    reference_tokenizer = SentencePieceProcessor(TOKENIZER_PATH)
    assert len(rows) == 1000 and "Exchange" not in get_physical_plan(encoded_df)
    for row in rows:
        assert row.round_trip and row.n_tokens == len(row.token_ids)
        assert reference_tokenizer.decode(row.token_ids) == row.text


def test_edge_cases_round_trip(spark):
    encoded_df = encode(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        load_model(TOKENIZER_PATH),
    )
    expected = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
    assert_same_rows(decode(encoded_df, load_model(TOKENIZER_PATH)).collect(), expected)
    assert encoded_df.filter("n_tokens = 0").count() == 3


def test_decode_handles_null_control_and_invalid_ids(spark):
    model = load_model(TOKENIZER_PATH)
    id_exprs = [
        "NULL",
        "array(1, 2)",
        "array(1, NULL, -5, 99999)",
        f"array({model.byte_ids[0xC3]})",
    ]
    df = spark.range(4).selectExpr(
        "id AS doc_id", f"array({', '.join(id_exprs)})[id] AS token_ids"
    )
    assert [row.text for row in decode(df, model).collect()] == [
        "",
        "",
        "⁇  ⁇  ⁇ ",
        "�",
    ]


def test_handles_empty_input_and_null_text(spark):
    assert encode(documents(spark, []), load_model(TOKENIZER_PATH)).count() == 0
    encoded_df = encode(
        documents(spark, [None]), load_model(TOKENIZER_PATH), verify=True
    )
    assert tuple(encoded_df.first()) == (0, [], 0, True)
