import random
import re

import pytest
import sentencepiece
from tokenizers import models

from tablewatch.llm import queries, token_counts
from tablewatch.llm.token_counts import UnigramVocabulary
from tests.llm.support import bag, documents, edge_case_rows, read_text_rows

SCORES = {
    "▁": -2.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "▁a": -2.5,
    "bab": -3.0,
    "abab": -9.0,
    "é": -3.0,
    "zzz": -1.5,
}


def pretokenize(text: str | None):
    for word in re.findall(
        r"\n| [^ \n]*|[^ \n]+", f" {text}".replace("▁", " ") if text else ""
    ):
        encoded = word.encode()
        byte_offsets = range(0, len(encoded), token_counts.PRETOKEN_BYTES)
        boundaries = [
            len(encoded[:offset].decode(errors="ignore").encode())
            for offset in byte_offsets
        ]
        yield from (
            encoded[start:end]
            for start, end in zip(boundaries, [*boundaries[1:], len(encoded)])
        )


def viterbi(word: bytes, vocabulary: UnigramVocabulary) -> tuple[float, int]:
    piece_scores = {
        piece.replace("▁", " ").encode(): score
        for piece, score in vocabulary.scores.items()
    }
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = {word[end - 1 : end]: vocabulary.fallback_score} | piece_scores
        transitions = (
            (best[end - len(piece)], score)
            for piece, score in candidates.items()
            if word.endswith(piece, 0, end)
        )
        best.append(
            min((cost - score, count + 1) for (cost, count), score in transitions)
        )
    return best[-1]


def test_prefix_sharing_matches_per_word_viterbi(spark):
    vocabulary = UnigramVocabulary(SCORES)
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("aaabbb é\n▁😀", k=60))) for i in range(200)]
    rows += [(500, "é😀" * 700), *edge_case_rows("abab bab")]
    expected = []
    for doc_id, text in rows:
        paths = [viterbi(word, vocabulary) for word in pretokenize(text)]
        expected.append(
            (
                doc_id,
                len(paths),
                sum(count for _, count in paths),
                -sum(cost for cost, _ in paths),
            )
        )
    result_df = token_counts.count_tokens(documents(spark, rows), vocabulary)
    assert bag(
        result_df.selectExpr("doc_id", "n_pretokens", "n_tokens", "round(log_prob, 3)")
    ) == bag(expected)


def test_tie_break_prefers_fewer_tokens(spark):
    assert (
        token_counts.count_tokens(
            documents(spark, [(1, "éab")]), UnigramVocabulary(SCORES)
        )
        .first()
        .n_tokens
        == 3
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    result_df = token_counts.count_tokens(
        documents(spark, rows), UnigramVocabulary(SCORES)
    )
    assert bag(result_df) == bag((doc_id, 0, 0, 0.0) for doc_id, _ in rows)


def test_document_token_counts_match_reference_tokenizers(spark, data_root):
    model_path = queries.tokenizer_path(queries.COUNTING_VOCABULARY)
    rows = read_text_rows(data_root / "sf0.001")
    pieces = [
        ("<unk>", -99.0),
        *UnigramVocabulary.from_sentencepiece(model_path).scores.items(),
    ]
    unigram = models.Unigram(
        [*pieces, *((f"<0x{byte:02X}>", -99.0) for byte in range(256))], 0, True
    )
    result_df = queries.document_token_counts(spark, str(data_root / "sf0.001")).select(
        "doc_id", "n_tokens"
    )
    assert dict(result_df.collect()) == {
        doc_id: sum(
            len(unigram.tokenize(word.decode().replace(" ", "▁")))
            for word in pretokenize(text)
        )
        for doc_id, text in rows
    }
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(
        model_file=model_path
    ).encode([text for _, text in rows])
    assert result_df.groupBy().sum("n_tokens").first()[0] == pytest.approx(
        sum(map(len, sentencepiece_ids)), rel=0.05
    )
