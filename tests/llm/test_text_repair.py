"""Spelling variants, conversation repair and WARC archives against brute-force
versions and round trips, on rows made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections import Counter
from itertools import product

import pytest

from tillcast.llm import conversations, queries
from tillcast.llm.conversations import cheapest_edits, repair_conversations
from tillcast.llm.spelling import one_edit, spelling_variants, text_words
from tillcast.llm.warc import page_record, read_records, read_warc, write_warc
from tillcast.session import new_work_dir
from tillcast.sources.tables import read_table


def edits_of(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def variants(words: list[str], shortest=5, least=3, ratio=2) -> dict:
    n = {w: k for w, k in Counter(words).items() if len(w) >= shortest and k >= least}
    letters = "".join(sorted({c for w in n for c in w}))
    out, forms = {}, {}
    for word, k in n.items():
        near = edits_of(word, letters) & n.keys()
        best = min(near, key=lambda w: (-n[w], w), default=None)
        forms[word] = best if best is not None and n[best] >= ratio * k else None
        out[word] = (k, len(near))
    for word in n:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] += (forms[word], n.get(forms[word]), root)
    return out


def found(table) -> dict:
    rows = table.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}


def test_variants_equal_every_possible_edit(spark, odd):
    documents = read_table(spark, odd, "documents").select("doc_id", "text")
    words = [w for r in documents.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or "")]
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in words]
    assert found(spelling_variants(text_words(documents))) == variants(words)


def test_variants_in_one_large_block(spark):
    # Made-up words: thousands share their first half, and many their letters.
    some = ["prefix" + "".join(w) for w in product("abcdefgh", repeat=4)]
    words = [w for i, w in enumerate(some) for _ in range(3 + i % 5 * 2)] + ["aaaaa", "aaaaaa"] * 3 + ["ÉÉÉÉÉ", "éÉÉÉÉ"] * 4 + ["abcde"] * 2
    assert found(spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"))) == variants(words)
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "1 2 3"), (None, "ÀB cÉ-dE")]
    assert [tuple(r) for r in text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [(None, "Àb"), (None, "cÉ"), (None, "de")]
    assert one_edit("abc", "abd") and one_edit("abc", "ab") and one_edit("ab", "aab") and not one_edit("abc", "acb") and not one_edit("abc", "abc")


def brute_repair(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost and first text of all edits of (role initial, weight), with up to two inserts at each place."""
    best = None
    # State, cost, edits and roles so far.
    todo = [("", 0, "")]
    for initial, weight in turns:
        ahead = {}
        for roles, cost, edits in todo:
            for n in range(3):
                for new in product("ua", repeat=n):
                    start, paid, told = roles + "".join(new), cost + 2 * n, edits + "I" * n
                    tries = [(start, paid + 3, told + "D")]
                    if weight < 2:
                        tries += [(start + initial, paid + weight, told + "K")] + [(start + r, paid + 2 + weight, told + "R") for r in "ua"]
                    for r, c, t in tries:
                        if re.fullmatch("(s?(ua)*u?)?", r):
                            ahead[r, t] = min(c, ahead.get((r, t), c))
        todo = [(r, c, t) for (r, t), c in ahead.items()]
    for roles, cost, edits in todo:
        for n in range(3):
            for new in product("ua", repeat=n):
                if re.fullmatch("(s?(ua)+)?", roles + "".join(new)):
                    one = (cost + 2 * n, edits + "I" * n)
                    best = one if best is None else min(best, one)
    return best


def as_rows(conv_id: int, turns: list[tuple[str, int]]) -> list[tuple]:
    """Made-up turns; weight 1 is a text without an end and weight 2 a blank one."""
    names = {"s": "system", "u": "user", "a": "assistant", "x": "xenon"}
    texts = ("text {}.", "text {}", " \t")
    return [(conv_id, i, names[r], texts[w].format(i)) for i, (r, w) in enumerate(turns)]


def test_repair_equals_all_possible_edits(spark):
    kinds = list(product("suax", range(3)))
    talks = [list(t) for n in (1, 2) for t in product(kinds, repeat=n)] + [[kinds[(i * k + j) % 12] for i in range(3)] for k in range(1, 12) for j in range(12)]
    rows = [r for i, t in enumerate(talks) for r in as_rows(i, t)]
    _, report = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: (r["cost"], r["audit"]) for r in report.collect()}
    assert got == {i: brute_repair(t) for i, t in enumerate(talks)}


def plain_repair(codes: list[int]) -> tuple[int, str]:
    """The same with whole texts kept for each state."""
    best = {0: (0, "")}
    for code in codes:
        ahead = {}
        for state, (cost, told) in best.items():
            for after, more, edits in conversations._moves(code)[state]:
                one = (cost + more, told + edits)
                ahead[after] = min(ahead.get(after, one), one)
        best = ahead
    return min((c + conversations.FINISH[s][0], t + conversations.FINISH[s][1]) for s, (c, t) in best.items())


def test_long_conversations_are_repaired_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE_BITS", 3)
    kinds = list(product("suax", range(3)))
    talks = [[kinds[(i * i * k + i // 3) % 12] for i in range(20 * k)] for k in range(1, 8)]
    rows = [r for i, t in enumerate(talks) for r in as_rows(i, t)]
    repaired, report = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in report.collect()}
    lines = repaired.orderBy("conv_id", "piece", "place").collect()
    for i, talk in enumerate(talks):
        assert (got[i]["cost"], got[i]["audit"]) == plain_repair(["suax".index(r) * 3 + w for r, w in talk])
        assert got[i]["illegal"] == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(talk, talk[1:]))
        mine = [r for r in lines if r["conv_id"] == i]
        assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in mine))
        assert "".join(r["edit"] for r in mine) == got[i]["audit"].replace("D", "")
        assert [r["text"] for r in mine if r["edit"] != "I"] == [r[3] for r, e in zip(as_rows(i, talk), got[i]["audit"].replace("I", "")) if e != "D"]


def test_repair_of_odd_turns(spark):
    # Made-up turns with missing values, repeats and white space.
    rows = [(None, None, None, None, 1), (None, 5, "user", "Hi.", 2), (None, 9, "user", "Hi.", 3), (7, 2, "user", "A \n", 4), (7, 2, "user", "A \n", 5), (7, 6, "assistant", "B!\x0b", 6), (8, None, "", "x.", 7)]
    turns, report = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece int"))
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {r["conv_id"]: tuple(r[c] for c in columns) for r in report.collect()} == {
        None: (3, 1, 1, 0, 2, 8, "DKDI"), 7: (3, 0, 1, 1, 1, 4, "KDK"), 8: (0, 0, 0, 0, 0, 3, "D"),
    }
    assert turns.filter("conv_id = 7").count() == 2
    none = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert [t.count() for t in none] == [0, 0]


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_archives_give_the_pages_back(spark, odd):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in read_table(spark, odd, "pages").collect()}
    first: dict[bytes, int] = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    got = queries.archived_pages(spark, odd).collect()
    assert len(got) == len(pages)
    for r in got:
        payload = pages[r["page_id"]]
        again = first[payload] != r["page_id"]
        assert (r["payload_bytes"], r["payload_digest"], r["problem"]) == (len(payload), sha1(payload), None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[payload]) if again else ("response", None))


def test_archives_of_odd_pages(spark):
    # Made-up pages: one repeats an id, one has no id, one is longer than a piece of the reader.
    large = "é0123456789" * 1_600_000
    rows = [(1, "http://a/ b\n", "same"), (1, None, "same"), (2, "http://a", "same"), (None, "", "same"), (3, "x", None), (4, "y", ""), (5, "z", large), (6, "w", "\0\0")]
    path = new_work_dir(spark, "archives")
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), path, least_bytes=1, file_records=3)
    got = sorted(read_warc(spark, path, payloads=True).collect(), key=lambda r: (r["record_id"], r["record_type"]))
    assert [(r["record_id"][9:], r["record_type"], r["refers_to"]) for r in got] == [
        ("", "revisit", "urn:page:1"), ("1", "response", None), ("1", "response", None), ("2", "revisit", "urn:page:1"),
        ("3", "response", None), ("4", "response", None), ("5", "response", None), ("6", "response", None),
    ]
    assert [r["payload"] for r in got if r["record_type"] == "response"] == [b"same", b"same", b"", b"", large.encode(), b"\0\0"]
    assert {r["payload_bytes"] for r in got if r["record_type"] == "revisit"} == {4} and not any(r["problem"] for r in got)
    empty = new_work_dir(spark, "archives")
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert read_warc(spark, empty).count() == 0


def test_reading_goes_on_behind_damage():
    # Made-up archive of four records, with deliberately corrupted bytes.
    members = [page_record(f"urn:page:{i}", "http://a", f"page {i} ".encode() * 50, None, "2024-01-01T00:00:00Z") for i in range(4)]
    whole = b"".join(members)
    assert gzip.decompress(whole).count(b"WARC/1.1") == 4
    assert [r["record_id"] for r in read_records(io.BytesIO(whole))] == [f"urn:page:{i}" for i in range(4)]
    broken = members[0] + members[1][:60] + b"\xff\xff\xff\xff" + members[1][64:] + b"\0\0" + members[2] + members[3][:-9]
    got = list(read_records(io.BytesIO(broken)))
    assert [r.get("record_id") for r in got if not r["problem"]] == ["urn:page:0", "urn:page:2"]
    assert got[1]["start"] == len(members[0]) and got[-1]["problem"] == "truncated"
    wrong = gzip.compress(gzip.decompress(members[0]).replace(b"page 0", b"page 9", 1))
    short = gzip.compress(gzip.decompress(members[0])[:-20])
    assert [r["problem"] for r in read_records(io.BytesIO(wrong + short + gzip.compress(b"no archive")))] == ["digest", "length", "header"]


@pytest.mark.parametrize("size", [1, 2, 7, 64, 257])
def test_halves_meet_in_the_cheapest_repair(size):
    codes = [(i * 7 + i * i // 5) % 12 for i in range(size)]
    cost, told = plain_repair(codes)
    ways = []
    for state in conversations._forward(codes, 0):
        edits = "".join(cheapest_edits(codes, 0, state)) + conversations.FINISH[state][1]
        ways.append((conversations._forward(codes, 0)[state][0] + conversations.FINISH[state][0], edits))
    assert min(ways) == (cost, told)
