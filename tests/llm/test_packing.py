import zlib
from collections import defaultdict

import numpy as np

from courtside.llm.packing import pack_documents, tokenizer_file
from tests.llm.rows import ODD_TEXTS, documents, words

ROWS = (
    [(i, " ".join(words(i, 3 + 7 * i))) for i in range(120)]
    + [(200 + i, t) for i, t in enumerate(ODD_TEXTS)]
    + [
        (300, "It's the CAT'S, isn't it?! e.g. 3.14, ...so ΣΣ. ÁB\nÄ,b.'s"),
        (301, "same id"),
        (301, "same id"),
        (None, "no id"),
    ]
)


def test_pieces_are_the_tokenizers_ids_and_sequences_have_no_gaps(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    found = pack_documents(documents(spark, ROWS), tokenizer_file(), max_tokens=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        if doc_id == 301:
            pieces = pieces[:1]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == ids
        assert [p.start for p in pieces] == [256 * n for n in range(len(pieces))]
        assert all(p.length == 256 for p in pieces[:-1])
    tokens = 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
        tokens += end
    assert len(by_sequence) <= 1.05 * tokens / 256 + 1


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), tokenizer_file()).count() == 0
