"""Alignment of two tokenizers against the libraries' own tokens, merged by byte position."""

import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from tidewater.llm import token_alignment

SPACE = "▁"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(files):
    """Groups and linked ids of a text, from whole texts and by sets of byte ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    entries = token_alignment.byte_level_entries(a.get_vocab(with_added_tokens=False))
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(SPACE, " ").encode()

    def align(text):
        if not text:
            return "", []
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts = [entries[i] for i in ids[0]], [piece(i) for i in ids[1]]
        if not b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            return "", []
        ends = [list(accumulate(map(len, p))) for p in parts]
        groups, links, low = [], [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            both = [[i for i, e in zip(x, y, strict=True) if low < e <= cut] for x, y in zip(ids, ends, strict=True)]
            groups.append("|".join(",".join(map(str, x)) for x in both))
            links.append((both[0][-1], both[1][-1]))
            low = cut
        return ";".join(groups), links

    return align


def test_random_strings_align_like_whole_texts(files, plain):
    r = random.Random(2)
    own = token_alignment.Aligner(*files)
    parts = ["the", "ing", "a", " ", " ", "  ", "é", "①", "\n", "\t", "0", ".,", "'s", "<|endoftext|>", "\x00", "\x1c", "\xa0", "日本", "I'll"]
    texts = ["".join(r.choice([*parts, *[SPACE] * (i % 9 == 0)]) for _ in range(r.randrange(20))) for i in range(3000)]
    for text, (_, _, groups, links) in zip(texts, own.align(texts), strict=True):
        want = plain(text)
        assert groups == want[0] and [divmod(x, own.size_b) for x in links.tolist()] == want[1], repr(text)


def test_link_counts_cover_all_documents(spark, files, plain):
    texts = ["the water level rises", "the the level", None, "", f"no {SPACE} text", "water " * 5000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, links string")
    size_b = token_alignment.aligner(*files).size_b
    got = token_alignment.with_link_counts(token_alignment.align_tokens(df, *files), size_b).collect()
    every = Counter(x for _, t, _ in rows for x in plain(t)[1])
    most = Counter()
    for (_, b), n in every.items():
        most[b] = max(most[b], n)
    assert len(got) == len(rows)
    for r in got:
        links = plain(texts[r["doc_id"]])[1]
        assert (r["n_best"], r["count_sum"]) == (sum(every[x] == most[x[1]] for x in links), sum(every[x] for x in links))
    assert token_alignment.with_link_counts(token_alignment.align_tokens(df.limit(0), *files), size_b).count() == 0
