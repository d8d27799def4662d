"""Words and windows of batches against plain string handling."""

import random

import pyarrow as pa

from tests.llm.corpora import WORDS, corpus
from tumorbank.llm.words import span_keys, text_pieces, window_starts


def test_words_and_keys_match_plain_splitting():
    texts = [t for _, t, _, _ in corpus()] + ["".join(random.Random(3).choices("ab é\t\n", k=500))]
    for piece_bytes in (1, 300, 1 << 20):
        seen, rows = {}, 0
        for piece in text_pieces(pa.array(texts), piece_bytes):
            keys = piece.word_keys()
            for i in range(piece.n_texts):
                words = WORDS.findall(texts[piece.first_row + i] or "")
                own = keys[piece.first_word[i] : piece.first_word[i + 1]]
                assert len(words) == len(own)
                assert all(seen.setdefault(w, k) == k for w, k in zip(words, own))
                rows += 1
        assert rows == len(texts) and len(set(seen.values())) == len(seen)


def test_windows_stay_inside_texts_and_case_folds_on_request():
    piece = next(text_pieces(pa.array(["a b c", "a b", None, "A B C d"])))
    starts = window_starts(piece, 3)
    assert starts.tolist() == [0, 5, 6]
    plain, lower = (span_keys(piece.word_keys(x), starts, starts + 3) for x in (False, True))
    assert plain[0] != plain[1] and lower[0] == lower[1]


def test_empty_column():
    assert list(text_pieces(pa.array([], pa.string()))) == []
