import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from bonusgrid.llm.packing import SlackPacker, WordTokenizer, pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts(vocabulary, odd_rows):
    whole = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    # Made-up texts with contractions, signs, control characters and markup of special tokens.
    texts = [t for _, t in odd_rows if t] + [
        "Don't you're the dogs' bone's", "a b c\x1cd\x85e", "<|endoftext|> x<|startoftext|>y", "Ünï-cödé;(a)b",
        "é ́ Å", "ΟΔΟΣ ΣΑΣ", "a_b [c] `d` {e|f}~ 12a34 $%&&& ***", "ǅ İ ß ªº µ"]
    for text in texts:
        expected = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert words.encode(text) == expected
        assert words.encode(text) == expected


def test_windows_have_the_least_slack():
    draw = random.Random(3)
    for _ in range(200):
        lengths = [draw.randint(1, 40) for _ in range(draw.randint(1, 9))]
        packer = SlackPacker(50)
        for length in lengths:
            packer.add(length, None)
        fills = {0}
        rest = sorted(lengths)[:-1]
        for length in rest:
            fills |= {f + length for f in fills}
        best = max(f + max(lengths) for f in fills if f + max(lengths) <= 50)
        assert sum(length for length, _ in packer.window()) == best


@pytest.mark.parametrize("capacity,waiting", [(4096, 2000), (64, 3)])
def test_every_token_lies_in_one_place(documents, odd_rows, vocabulary, capacity, waiting):
    # Many copies of one length leave slack that only cutting fills.
    rows = odd_rows + [(100 + i, "copy " * 40) for i in range(50)]
    whole = Tokenizer.from_file(vocabulary)
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[doc_id].append([*whole.encode(text or "", add_special_tokens=False).ids, 2])
    found = pack_documents(documents(rows), vocabulary, capacity, waiting_pieces=waiting).collect()
    sequences, lengths = defaultdict(list), defaultdict(int)
    for r in found:
        assert any(len(i) == r.doc_tokens and zlib.crc32(np.array(i[r.start: r.start + r.length], "<u4").tobytes())
                   == r.ids_crc32 for i in ids[r.doc_id])
        sequences[r.sequence_id].append(r)
        lengths[r.doc_id] += r.length
    assert lengths == {doc_id: sum(map(len, texts)) for doc_id, texts in ids.items()}
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end == pieces[0].sequence_length and end <= capacity and end & (end - 1) == 0
    assert pack_documents(documents([]), vocabulary).count() == 0
