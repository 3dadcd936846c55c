"""Every operator against a plain computation, on small tables with odd rows made up for the tests."""

import gzip
import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from opsight.llm import components, fingerprints, line_dedup, ngram_join, packing, pieces, quality_model, quality_rules, token_counts, token_files, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, node string, run string, drop string"
WORDS = [f"word{i}" for i in range(400)]


def _text(start, n=60, step=7):
    return " ".join(WORDS[(start + i * step) % 400] for i in range(n))


TEXTS = [
    None, "", " \n\t", "a", "one two three", _text(0), _text(0), _text(0)[:-3] + "end", _text(0).upper(), _text(3, 200), "x" * 50_000,
    "no break　here  two blanks\t tab\r\n", "<|endoftext|> stays <|startoftext|>", "日本語 text é ÀÉ ² ½ it's", _text(9, 5000), "\x00 zero \x1c byte",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", None)[i % 2], f"s{i % 3}", None, 1, "n", "r", "d") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library_ids(name, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(_file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_are_those_of_the_library(docs, nothing):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, _file("word_bpe_49k.json")).collect()}
    want = _library_ids("word_bpe_49k.json", TEXTS)
    assert got == {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(TEXTS, want))}
    assert token_counts.count_tokens(nothing, _file("word_bpe_49k.json")).count() == 0


def test_numbers_are_unpacked_as_they_were_packed():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for first in range(len(numbers) + 1):  # lists of any length, empty ones included
        counts = np.array([first, 0, len(numbers) - first, 0])
        control, data = token_files.pack_lists(numbers, counts)
        assert token_files.unpack_lists(control, data, counts).tolist() == numbers.tolist()
        assert token_files.unpack_lists(control[2:], data[2:], counts[2:]).tolist() == numbers[first:].tolist()
        assert [len(c) for c in control.to_pylist()] == (-(-counts // 4)).tolist()


def test_token_files_hold_all_ids_in_order(spark, docs, scratch):
    token_files.write_token_files(docs, _file("word_bpe_49k.json"), f"{scratch}/t")
    start = 0
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect())
    assert len(rows) == len(TEXTS)
    for row, ids in zip(rows, _library_ids("word_bpe_49k.json", TEXTS)):
        assert (row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (start, [*ids, 1])
        start += len(ids) + 1


def test_pieces_and_their_spans(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    for row in pieces.encode_pieces(docs, _file("piece_bpe_32k.model")).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == [*library.encode(text), library.eos_id()]
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(row.starts, row.starts[1:])) == source


@pytest.mark.parametrize("trim", [True, False])
def test_normalisation_through_a_compiled_character_map(trim):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto.FromString(open(_file("piece_bpe_32k.model"), "rb").read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model.normalizer_spec.precompiled_charsmap = proto.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = trim
    own, library = pieces.PieceEncoder(model.SerializeToString()), sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [t or "" for t in TEXTS] + ["ﬁne ① Å  ", " ㌔ｱ "]
    assert [ids.tolist() for ids, _ in own.encode(texts)] == library.encode(texts)


def test_packing_fills_sequences_without_gaps(docs, nothing):
    rows = packing.pack_documents(docs, capacity=64).collect()
    ids = {i: np.array([*x, 0], "<u4") for i, x in enumerate(_library_ids("byte_bpe_50k.json", TEXTS))}
    assert Counter({i: len(x) for i, x in ids.items()}) == sum((Counter({r.doc_id: r.length}) for r in rows), Counter())
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.05 * sum(ends.values()) / 64 + 1
    assert packing.pack_documents(nothing).count() == 0


def test_winnowing_takes_the_rightmost_smallest_hash():
    for text in ("abababababab", "a" * 40, "the quick brown fox jumps over the lazy dog " * 2, "ab", ""):
        every, _ = fingerprints.winnow(text, 3, 1)
        hashes, places = fingerprints.winnow(text, 3, 4)
        want = []
        for i in range(max(len(every) - 3, min(len(every), 1))):
            window = every[i : i + 4].tolist()
            place = i + max(k for k, h in enumerate(window) if h == min(window))
            want += [place] if place not in want else []
        assert places.tolist() == want and hashes.tolist() == every[want].tolist()


def test_neighbours_by_descending_id(docs, nothing):
    rows = sorted(fingerprints.compare_neighbours(docs).collect(), key=lambda r: -r.doc_id)
    texts = [t or "" for t in TEXTS][::-1]
    for row, own, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        third = len(own) // 3
        assert row.edited_sha256 == hashlib.sha256((own[: len(own) - third] + following[:third]).encode()).hexdigest()
        (hashes, places), *others = (fingerprints.winnow(t) for t in (own, own[: len(own) - third] + following[:third], following))
        assert (row.n_chars, row.fingerprint, row.positions) == (len(own), "".join(f"{h:08x}" for h in hashes), places.tolist())
        near = [len({*hashes} & {*o}) / len({*hashes} | {*o}) if len(hashes) or len(o) else 1 for o, _ in others]
        assert [row.near_edited, row.near_next] == near
    assert {r.doc_id: r.fingerprint for r in rows}[5] == {r.doc_id: r.fingerprint for r in rows}[6]
    assert fingerprints.compare_neighbours(nothing).count() == 0


@pytest.mark.parametrize("hot", [ngram_join.HOT, 3])
def test_near_duplicates_against_all_pairs(spark, nothing, hot):
    """Also with n-grams whose sets are dealt over several tasks, and texts from one template."""
    base = _text(0, 100).split()
    texts = [*TEXTS, *(" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 100, 9)), " ".join(base[:-8]), "ONE two\nthree"]
    texts += [" ".join([*base[::-1][:n], f"own{i}", *base[::-1][n : 2 * n]]) for n in (17, 25) for i in range(12)]  # too different, and alike
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(frame, hot).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_texts_from_one_template_are_not_paired(spark):
    """Sets of 31 n-grams can share at most 26 from the sixth on, which is too few; from the first on, all can be alike."""
    columns = "gram long, node long, size long, place long, root long"
    late, early = ([(gram, node, 31, place, node) for node in range(50)] for gram, place in ((1, 5), (2, 0)))
    assert ngram_join.between_groups(spark.createDataFrame(late, columns)).count() == 0
    assert ngram_join.between_groups(spark.createDataFrame(early, columns)).count() == 50 * 49 / 2


def test_rows_without_an_id_link_others(spark):
    base = _text(0, 100).split()
    first, between, last = (" ".join(f"new{i}" if i in changed else w for i, w in enumerate(base)) for changed in ((), (20, 40), (20, 40, 60, 80)))
    frame = spark.createDataFrame([(5, first), (None, between), (None, between), (7, last), (8, "another text")], "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in ngram_join.near_duplicates(frame).collect())
    assert got == {(5, 5): 1, (None, 5): 2, (7, 5): 1, (8, 8): 1}


def test_ngrams_are_counted_finely(spark, docs, nothing):
    """Over all tasks, and in so many slots that an n-gram of 25 texts stands out among a hundred million others."""
    grams = np.concatenate(ngram_join.shingles(pa.array([t or "" for t in TEXTS])))
    found = ngram_join.rarities(ngram_join.describe(docs))
    assert 25 > 2 * (1e8 / len(found)) ** 0.5
    assert (found == np.bincount((grams >> np.uint64(65 - len(found).bit_length())).astype(np.int64), minlength=len(found))).all()
    assert not ngram_join.rarities(ngram_join.describe(nothing)).any()


def test_few_texts_but_those_to_compare_are_shuffled(spark):
    texts = spark.range(-5000, 5000).selectExpr("id as key", "string(id) as text")
    wanted = {-5000, -77, 0, 1, 4999}
    keys = spark.createDataFrame([(k,) for k in [*wanted, 1, 10**12]], "key long")
    got = [(r.key, r.text) for r in ngram_join.sift_texts(texts, keys).collect()]
    assert {(k, str(k)) for k in wanted} <= set(got) and len(got) < 20
    assert ngram_join.sift_texts(texts, keys.limit(0)).count() == 0


def test_near_duplicates_leave_no_shuffle_files(spark):
    """Each step's are deleted when it ends, without waiting for garbage collection; later queries keep the session's settings."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if os.path.basename(f).startswith("shuffle_")}

    before, value = shuffle_files(), spark.conf.get(setting)
    texts = [_text(0, 100), _text(0, 99), _text(1, 100), _text(1, 99) + " end"]
    ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2))
    end = time.monotonic() + 20
    while (left := shuffle_files() - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(setting) == value


def test_components_of_a_long_path(spark, scratch):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 90), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components.connected_components(links, f"{scratch}/c").collect()} == {i: 0 for i in range(1, 51)} | {100: 90}


def test_lines_of_many_sites_stay_in_one_document(spark, nothing):
    rows = [(i, f"menu\nown {i}\n menu ", f"s{i}") for i in range(6)] + [(6, None, "s1"), (7, "menu", None), (None, "menu", "s9"), (8, "own 1", "s1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(frame, sites=5).collect()}
    assert got == {0: "menu\nown 0\n menu "} | {i: f"own {i}" for i in range(1, 6)} | {6: None, 7: "", None: "menu", 8: "own 1"}
    assert line_dedup.remove_widespread_lines(nothing).count() == 0


def test_only_very_short_lines_need_many_sites(spark):
    five, four = ["Released under the MIT License.", "To be or not to be", "版权所有，保留所有权利"], "All of this was on four sites."
    rows = [(i, "\n".join([*five, *[four] * (i < 4), "Read on", f"own {i}"]), f"s{i}") for i in range(5)]
    rows += [(i, "Top of page", f"s{i}") for i in range(10, 20)] + [(i, "Go back", f"s{i}") for i in range(20, 29)]
    got = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [got[i].split("\n") for i in range(1, 5)] == [[*[four] * (i < 4), "Read on", f"own {i}"] for i in range(1, 5)]
    assert got[0] == rows[0][1]
    assert [got[i] for i in range(10, 29)] == ["Top of page"] + [""] * 9 + ["Go back"] * 9


def test_counts_of_the_quality_rules(docs):
    for row in quality_rules.with_counts(docs, "doc_id").collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_binomial_bound(spark):
    from math import comb, log

    frame = spark.createDataFrame([(0, 50), (3, 700), (9, 200)], "k long, n long")
    for row in frame.select("k", "n", quality_rules.log_binomial_cdf(frame.k, frame.n, 0.05).alias("p")).collect():
        assert row.p == pytest.approx(log(sum(comb(row.n, i) * 0.05**i * 0.95 ** (row.n - i) for i in range(row.k + 1))))


def test_variety_of_words_is_that_of_the_whole_text():
    def variety(*runs):
        return quality_model.statistics(" ".join(w for run in runs for w in run))[7]

    varied, dull = WORDS[:200], ["same", "words,"] * 100
    assert variety(varied, dull, dull) == variety(dull, dull, varied) == pytest.approx(np.log((204 + 14) / (600 - 204 + 6)))
    assert variety(varied, dull[:50]) == pytest.approx(np.log((202 + 14) / (250 - 202 + 6)))


def test_classifier_on_labels_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality_model.score_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.97 * len(scored)


def test_derived_records_refer_to_their_response():
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: b\r\n\r\n<p>Caf\xe9 &amp; bar<script>no</script><br>two"
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: {len(body)}\r\n\r\n"
    metadata, text = warc.derive(head.encode() + body + b"\r\n\r\n")
    assert text["content"] == "Café & bar\ntwo" and "http-header-x-a: b" in metadata["content"]
    assert metadata["refers_to"] == text["refers_to"] == "<urn:a>" and metadata["record_id"] != text["record_id"]
    assert warc.derive(None) == warc.derive(b"junk") == warc.derive(head.replace("response", "request").encode()) == []


def test_text_of_chunked_and_compressed_responses():
    """The responses, also the damaged ones, are made up for the test."""
    page = ("<p>" + " ".join(hashlib.md5(b"%d" % i).hexdigest() for i in range(300))).encode()
    whole = page[3:].decode()

    def text(body, *headers):
        http = "\r\n".join(["HTTP/1.1 200 OK", *headers]).encode() + b"\r\n\r\n" + body
        return warc.derive(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\n\r\n" + http)[1]["content"]

    def chunked(data):
        return b"".join(b"%x;a=b\r\n%s\r\n" % (len(data[i : i + 999]), data[i : i + 999]) for i in range(0, len(data), 999)) + b"0\r\nX-Sum: 1\r\n\r\n"

    chunks, raw = "Transfer-Encoding: chunked", zlib.compressobj(wbits=-15)
    packed = {"gzip": [gzip.compress(page), gzip.compress(page[:99]) + gzip.compress(page[99:])], "deflate": [zlib.compress(page), raw.compress(page) + raw.flush()]}
    assert text(chunked(page), chunks) == text(page, chunks) == whole
    assert text(chunked(b""), chunks) == ""
    for coding, bodies in packed.items():
        named = f"Content-Encoding: {coding}"
        assert text(page, named) == text(page, named, chunks) == whole
        for body in bodies:
            assert text(body, named) == text(chunked(body), named, chunks) == whole
            part = text(chunked(body)[:3000], named, chunks)
            assert len(part) > 2000 and whole.startswith(part)


def test_filters_pass_on_all_columns(spark, docs, nothing):
    """With names that the operators use themselves, and labels that are null, repeated or contradictory."""
    labels = spark.createDataFrame([(5, 1), (5, 1), (6, 0), (6, 1), (7, None), (8, 0), (9, 0)], "doc_id long, quality int")
    more = docs.selectExpr("*", "1 as surplus", "2 as doc", "3 as cleaned", "4 as statistics", "5 as kept", "6 as counts")
    for keep in (lambda d: quality_rules.keep_good(d, labels), lambda d: quality_model.keep_good(d, labels), ngram_join.keep_one_of_each):
        assert keep(more).columns == more.columns
        assert keep(more).count() > 0
        assert keep(nothing).count() == 0
    assert line_dedup.remove_widespread_lines(more).select(*more.columns).count() == len(TEXTS)


def _response(body, media="text/html"):
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: "
    return head + media.encode() + b"\r\n\r\n" + body


def test_any_page_gives_records(spark):
    """Pages made up for the test: odd character sets, tags that never end, repeated and missing records."""
    odd = [_response(b"<p>plain +2AA- \\ud800 text</p>", f"text/html; charset={c}") for c in ("idna", "undefined", "utf-7", "unicode_escape", "hex", "none-such")]
    endless = [_response(b"<p>seen</p>" + part * (1_000_000 // len(part))) for part in (b"<!--", b"<script ", b"<script>", b"<noscript>", b"<head><b>", b"<a", b"<", b"</script ")]
    records = [*odd, *endless, odd[0], odd[0], None, b"", b"junk", _response(b"x").replace(b"\r\n\r\nHTTP", b"\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\nHTTP")]
    table = spark.createDataFrame([(r, "x") for r in records], "record binary, type string").repartition(2)
    got = warc.derived_records(table).collect()
    assert len(got) == 2 * (len(odd) + len(endless) + 2 + 1)
    texts = [r.content for r in got if r.type == "conversion"]
    assert sum(t.startswith("plain") for t in texts) == len(odd) + 2 and sum(t.startswith("seen") for t in texts) == len(endless)
    assert warc.derived_records(table.limit(0)).count() == 0


def test_page_text_leaves_out_what_is_not_seen():
    cases = {
        "a<!-- b -->c": "a c", "a<script>x < 1</SCRIPT >b": "a b", "a<script>var code": "a", "1 < 2 <b>x</b>": "1 < 2 x", "<p>a<br/>b": "a\nb",
        "<head><title>t</title></head>x": "x", "<head>kept": "kept", "<header>h</header>x": "h\nx", "a &amp; b<i": "a & b<i", "<!doctype html>d": "d", "": "",
    }
    assert {page: warc.page_text(page) for page in cases} == cases


@pytest.mark.parametrize("low, high", [(350, 1200), (900, 1500), (683, 1100), (1, 700), (2048, 2049)])
def test_packing_needs_no_more_sequences_than_best_fit(low, high):
    counts = np.bincount(np.random.default_rng(low).integers(low, high, 5000), minlength=2049)
    packed = packing.fewest_sequences(counts)
    held = np.zeros(2049, np.int64)
    for content, times in packed.items():
        assert sum(content) <= 2048
        np.add.at(held, list(content), times)
    assert (held == counts).all()
    assert packed.total() <= packing.whole_sequences(counts, Counter()).total()
