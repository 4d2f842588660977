import os

import pytest

from wordloom.operators import pair_counts
from wordloom.plans import jobs


def write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def read_lines(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    return [ln for p in parts for ln in open(os.path.join(path, p), encoding="utf-8").read().splitlines()]


def test_stripe_program_writes_the_pair_program_bytes(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "a.txt", "The cat, the hat.\nthe cat\n9 lives\nb % c\n")
    write(src, "_skip.txt", "never read\n")
    jobs.cooccurrence_pairs_job(spark, src, os.path.join(scratch, "pairs"))
    jobs.cooccurrence_stripes_job(spark, src, os.path.join(scratch, "stripes"))
    pairs = read_lines(os.path.join(scratch, "pairs"))
    assert pairs == read_lines(os.path.join(scratch, "stripes"))
    assert pairs[0] == "% c\t1" and "never" not in " ".join(pairs)


def test_word_and_letter_programs(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "a.txt", "The cat, the hat.\nthe cat\n9 lives\n")
    jobs.word_count_job(spark, src, os.path.join(scratch, "wc"))
    jobs.letter_count_job(spark, src, os.path.join(scratch, "lc"))
    assert read_lines(os.path.join(scratch, "wc")) == [
        "9\t1", "The\t1", "cat\t1", "cat,\t1", "hat.\t1", "lives\t1", "the\t2"]
    assert read_lines(os.path.join(scratch, "lc")) == ["c\t2", "h\t1", "l\t1", "t\t3"]
    with pytest.raises(Exception):
        jobs.word_count_job(spark, src, os.path.join(scratch, "wc"))


def test_relative_frequency_programs_agree(spark, scratch):
    src = os.path.join(scratch, "in")
    write(src, "a.txt", "a b c\nb % c\nx y x y\n")
    jobs.relative_frequency_job(spark, src, os.path.join(scratch, "rf"))
    jobs.relative_frequency_partitioned_job(spark, src, os.path.join(scratch, "rf2"), 2)
    one = read_lines(os.path.join(scratch, "rf"))
    assert one[0] == "% c\t1.0" and "b %\t0.3333333333333333" in one
    assert sorted(one) == sorted(read_lines(os.path.join(scratch, "rf2")))


def test_pair_programs_write_in_key_order_from_many_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(pair_counts, "BUCKET_PAIRS", 4)
    src = os.path.join(scratch, "in")
    write(src, "a.txt", "a b c d e\nb % c é a\nx y x y z\nc a b\n")
    programs = {"pairs": jobs.cooccurrence_pairs_job, "stripes": jobs.cooccurrence_stripes_job, "rf": jobs.relative_frequency_job}
    for name, job in programs.items():
        job(spark, src, os.path.join(scratch, name))
        keys = [tuple(k.encode() for k in ln.split("\t")[0].split(" ")) for ln in read_lines(os.path.join(scratch, name))]
        assert keys == sorted(keys) and len(keys) == len(set(keys)) == 26
        assert len([p for p in os.listdir(os.path.join(scratch, name)) if p.startswith("part-")]) > 2
    jobs.relative_frequency_partitioned_job(spark, src, os.path.join(scratch, "rf2"), 2)
    assert sorted(read_lines(os.path.join(scratch, "rf"))) == sorted(read_lines(os.path.join(scratch, "rf2")))


def test_tfidf_program_quarantines_bad_ids(spark, scratch):
    src = os.path.join(scratch, "docs")
    write(src, "d.txt", "1 Apple banana apple\n2 banana cherry\n10 banana Apple cherry,\n3\nabc x\n")
    out = os.path.join(scratch, "index")
    jobs.tfidf_index_job(spark, src, out, 1)
    lines = read_lines(out)
    assert lines[0].startswith("apple\t1,0.60205999132796")
    assert [ln.split("\t")[1].split(",")[0] for ln in lines if ln.startswith("banana\t")] == ["1", "2", "10"]
    bad = spark.read.parquet(out + ".quarantine").collect()
    assert [(r.id_text, r.raw) for r in bad] == [("abc", "abc x")]
