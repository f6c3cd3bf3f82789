"""Aligned tokens of two tokenizers, against links found token by token."""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from alertlake.llm.bpe import byte_characters
from alertlake.llm.token_alignment import count_pairs, index_pairs, score_documents
from tests.llm.corpus import SCHEMA, make_documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

ODD_TEXTS = [" lead", "trail ", "a  b", "a   b", "x\n y", "x \n\n  y", "<|endoftext|> <s> </s> <unk> <0x0A>", "a▁b", "  b", "　", "\x1c x", " ", "\n", "日本 語 x", "\x00 a", "ﬃ ½"]


def align(text, a, b):
    """Tokens of both sides, links and groups of one text."""
    shown_as = {shown: byte for byte, shown in byte_characters().items()}
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelled = [bytes(shown_as[c] for c in a.id_to_token(i)) for i in ids[0]], []
    for i in ids[1]:
        piece = b.id_to_piece(i)
        spelled[1].append(bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
    if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
        return (), (), [], ""
    ends = [list(accumulate(map(len, s))) for s in spelled]
    links, groups, group, i, j = [], [], ([ids[0][0]], [ids[1][0]]), 0, 0
    while True:
        links.append((ids[0][i], ids[1][j]))
        end, other = ends[0][i], ends[1][j]
        if end == other:
            groups.append("|".join(",".join(map(str, side)) for side in group))
            group = ([], [])
            if i + 1 == len(ids[0]):
                return *ids, links, ";".join(groups)
        if end <= other:
            i += 1
            group[0].append(ids[0][i])
        if other <= end:
            j += 1
            group[1].append(ids[1][j])


def test_links_and_groups(spark):
    rows = make_documents() + [(900 + i, text, "s", "x") for i, text in enumerate(ODD_TEXTS)]
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    aligned = [(doc_id, *align(text or "", a, b)) for doc_id, text, *_ in rows]
    links, holders, most = Counter(), defaultdict(set), Counter()
    for place, (*_, found, _) in enumerate(aligned):
        links.update(found)
        for pair in found:
            holders[pair].add(place)
    for (_, other), times in links.items():
        most[other] = max(most[other], times)

    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    index = index_pairs(docs, *FILES, keep_groups=True)
    counts = count_pairs(index)
    assert {(r["a"], r["b"]): (r["links"], r["documents"]) for r in counts.collect()} == {p: (n, len(holders[p])) for p, n in links.items()}
    expected = Counter(
        (i, len(x), len(y), groups.count("|"), len(found), groups, sha256(groups.encode()).hexdigest() if groups else "",
         sum(links[p] == most[p[1]] for p in found), sum(links[p] for p in found))
        for i, x, y, found, groups in aligned
    )
    assert Counter(map(tuple, score_documents(index, counts).collect())) == expected

    empty = index_pairs(docs.where("false"), *FILES)
    assert score_documents(empty, count_pairs(empty)).count() == 0
