"""Tests for tokenization against SentencePiece and exhaustive search, including encode/decode round trips."""

import os
import random

import pytest
import sentencepiece

from signalframe.llm import jobs, vocabulary
from signalframe.llm.tokenizing import decode_token_ids, with_token_ids
from signalframe.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents,
    add_colliding_columns,
)

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.DEFAULT_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0, vocabulary.BYTE) for byte in range(256)]


@pytest.fixture(scope="module")
def pieces():
    return vocabulary.load_vocabulary()


def test_token_ids_match_sentencepiece_on_adversarial_texts(spark, pieces):
    rng = random.Random(0)
    all_pieces = [
        REFERENCE_TOKENIZER.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, len(REFERENCE_TOKENIZER))
    ]
    texts = ["".join(rng.choices(all_pieces, k=30)) for _ in range(3000)]
    texts += [
        f"a{char * run_length}b{char * run_length}"
        for char in " -=*.a0\n—"
        for run_length in range(1, 70)
    ]
    texts += ["<s> <unk> <0x41>", "a▁b", "\x00\x00", "".join(map(chr, range(1, 3000)))]
    df = add_colliding_columns(
        make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        "token_ids",
        "N_TOKENS",
    )
    rows = collect_and_check_passthrough(
        with_token_ids(df, pieces).withColumn(
            "again", decode_token_ids("token_ids", pieces)
        )
    )
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        text = row.text or ""
        assert row.token_ids == REFERENCE_TOKENIZER.encode(
            text
        ) and row.n_tokens == len(row.token_ids)
        assert row.again == text.replace("▁", " ") and row.lossless == ("▁" not in text)


def test_handles_empty_input_and_null_text(spark, pieces):
    assert with_token_ids(make_documents(spark, []), pieces).isEmpty()
    assert (
        with_token_ids(make_documents(spark, [(1, None)]), pieces).first().token_ids
        == []
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(0)
    words = {
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 7))) for _ in range(40)),
    }
    scores = {word: -rng.uniform(1, 9) for word in sorted(words)}
    entries = [
        *((word, score, vocabulary.NORMAL) for word, score in scores.items()),
        *BYTE_PIECES,
    ]
    model = vocabulary.Vocabulary(entries, vocabulary.UNIGRAM, dummy_prefix=False)

    def compute_best_score(text):
        candidate_scores = (
            scores[word] + compute_best_score(text[len(word) :])
            for word in words
            if text.startswith(word)
        )
        return max(candidate_scores, default=0)

    texts = [
        "é".join("".join(rng.choices("ab", k=12)) for _ in range(2)) for _ in range(30)
    ]
    for row in with_token_ids(make_documents(spark, enumerate(texts)), model).collect():
        assert model.scores[row.token_ids].sum() == pytest.approx(
            sum(map(compute_best_score, row.text.split("é")))
        )
        assert row.lossless


def test_decode_handles_special_and_invalid_token_ids(spark, pieces):
    valid_sequences = [
        [],
        [1, *REFERENCE_TOKENIZER.encode("a b"), 2],
        [*REFERENCE_TOKENIZER.encode("a"), 0],
        [REFERENCE_TOKENIZER.piece_to_id("<0xE2>")],
    ]
    ids_df = create_local_table(
        spark, zip([*valid_sequences, None, [5, None], [-1], [32000]]), "ids array<int>"
    )
    texts = [row[0] for row in ids_df.select(decode_token_ids("ids", pieces)).collect()]
    assert texts == [
        *map(REFERENCE_TOKENIZER.decode_ids, valid_sequences),
        None,
        None,
        None,
        None,
    ]


def test_rejects_lossy_tokenizer_models(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        vocabulary.Vocabulary([("a", 0.0, vocabulary.NORMAL)], vocabulary.BPE)
    (tmp_path / "default.model").write_bytes(b"")
    with pytest.raises(ValueError, match="leaves characters and white space"):
        vocabulary.load_vocabulary(str(tmp_path / "default.model"))


def test_report_matches_sentencepiece_for_every_document(spark, sample_data):
    documents_df = jobs.read_documents(spark, sample_data)
    rows = (
        jobs.token_ids(spark, sample_data)
        .join(documents_df, "doc_id", "right")
        .collect()
    )
    assert all(
        row.token_ids == REFERENCE_TOKENIZER.encode(row.text) and row.lossless
        for row in rows
    )
