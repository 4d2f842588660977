"""The reports stated once more as SQL, for DuckDB over the same tables.

Each constant states, independently of the Spark code, what one report in
``wordloom.plans.reports`` returns; the tests run both and compare.  The SQL
expects the tables registered as views under their own names.  Pairs are
built by a position self-join rather than by array slicing, so the two
formulations share nothing but the definitions.

DuckDB's ``lower`` does not apply the root-locale special cases that Spark
(through Java/ICU case mapping) applies: a final capital sigma lowers to
``ς`` and ``İ`` lowers to ``i`` followed by U+0307.  ``_lower_root`` adds
both rules before lowering.
"""

from __future__ import annotations

WS = r"[^ \t\n\r\f]+"
TERM = r"""[^ \t\n\f!"#$&''()*,\-./:;<>?\[\\\]_{}~]+"""
SPACE = r"[^ ]+"

# Cased letters and case-ignorable characters, as the final-sigma rule uses them.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r".''’:·^`\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}"  # quote doubled for SQL
_FINAL_SIGMA = f"([{_CASED}][{_IGNORABLE}]*)Σ([{_IGNORABLE}]*)([^{_CASED}{_IGNORABLE}]|$)"


def _lower_root(x: str) -> str:
    dotted = f"replace({x}, 'İ', 'i' || chr(775))"
    final = f"regexp_replace({dotted}, '{_FINAL_SIGMA}', '\\1ς\\2\\3', 'g')"
    return f"lower({final})"


_VISIBLE = """vis AS (
  SELECT file_id, corpus_id FROM source_files
  WHERE NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]'))"""

LINES_CTE = f"""WITH {_VISIBLE},
dl AS (
  SELECT DISTINCT ON (r.file_id, r.line_no) r.file_id, r.line_no, r.line, v.corpus_id
  FROM raw_lines r JOIN vis v ON r.file_id = v.file_id WHERE r.line IS NOT NULL),
t1 AS (
  SELECT file_id, line_no, corpus_id,
         CASE WHEN line_no = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l0
  FROM dl),
t2 AS (
  SELECT file_id, line_no, corpus_id,
         string_split(CASE WHEN ends_with(l0, chr(13)) THEN substr(l0, 1, length(l0) - 1) ELSE l0 END,
                      chr(13)) AS parts
  FROM t1),
lines AS (
  SELECT file_id, line_no, corpus_id, generate_subscripts(parts, 1) - 1 AS sub_no, unnest(parts) AS line
  FROM t2),
toks AS (
  SELECT file_id, line_no, sub_no, corpus_id, regexp_extract_all(line, '{WS}') AS w FROM lines),
ws AS (
  SELECT file_id, line_no, sub_no, corpus_id, generate_subscripts(w, 1) - 1 AS pos, unnest(w) AS word
  FROM toks),
initials AS (
  SELECT file_id, line_no, sub_no, corpus_id, pos, substr(lower(substr(word, 1, 1)), 1, 1) AS letter
  FROM ws),
letters AS (
  SELECT * FROM initials WHERE regexp_matches(letter, '^\\p{{L}}$') AND unicode(letter) < 65536),
terms AS (
  SELECT file_id, line_no, sub_no, corpus_id,
         list_transform(regexp_extract_all(line, '{TERM}'), lambda x: {_lower_root('x')}) AS t
  FROM lines),
lt AS (
  SELECT file_id, line_no, sub_no, corpus_id, generate_subscripts(t, 1) - 1 AS pos, unnest(t) AS term
  FROM terms),
pairs AS (
  SELECT a.file_id, a.line_no, a.sub_no, a.corpus_id, a.pos AS i, b.pos AS j, a.term AS w1, b.term AS w2
  FROM lt a JOIN lt b
    ON a.file_id = b.file_id AND a.line_no = b.line_no AND a.sub_no = b.sub_no AND a.pos < b.pos),
pc AS (
  SELECT w1, w2, count(*)::BIGINT AS cnt FROM pairs GROUP BY w1, w2),
marg AS (
  SELECT w1, sum(cnt)::BIGINT AS marginal FROM pc GROUP BY w1),
rf AS (
  SELECT pc.w1, pc.w2, pc.cnt, pc.cnt::DOUBLE / marg.marginal::DOUBLE AS rel_freq
  FROM pc JOIN marg ON pc.w1 = marg.w1)
"""

DOCS_CTE = f"""WITH {_VISIBLE},
dd AS (
  SELECT DISTINCT ON (d.file_id, d.line_no) d.file_id, d.line_no, d.raw, v.corpus_id
  FROM doc_lines d JOIN vis v ON d.file_id = v.file_id WHERE d.raw IS NOT NULL),
p1 AS (
  SELECT *, CASE WHEN ends_with(raw, chr(13)) THEN substr(raw, 1, length(raw) - 1) ELSE raw END AS l
  FROM dd),
p2 AS (
  SELECT *, ltrim(l, ' ') AS t FROM p1 WHERE NOT regexp_matches(l, '^ *$')),
p3 AS (
  SELECT file_id, line_no, corpus_id, raw,
         CASE WHEN strpos(t, ' ') > 0 THEN substr(t, 1, strpos(t, ' ') - 1) ELSE t END AS id_text,
         CASE WHEN strpos(t, ' ') > 0 THEN substr(t, strpos(t, ' ') + 1) ELSE '' END AS body
  FROM p2),
parsed AS (
  SELECT *, (regexp_matches(id_text, '^[0-9]+$') AND try_cast(id_text AS BIGINT) IS NOT NULL) AS valid
  FROM p3),
records AS (
  SELECT file_id, line_no, corpus_id, try_cast(id_text AS BIGINT) AS doc_id, body FROM parsed WHERE valid),
rterms AS (
  SELECT file_id, line_no, corpus_id, doc_id,
         list_transform(regexp_extract_all(body, '{SPACE}'), lambda x: {_lower_root('x')}) AS t
  FROM records),
dt AS (
  SELECT file_id, line_no, corpus_id, doc_id, generate_subscripts(t, 1) - 1 AS pos, unnest(t) AS term
  FROM rterms),
tf AS (SELECT term, doc_id, count(*)::BIGINT AS tf FROM dt GROUP BY term, doc_id),
dfr AS (
  SELECT term, count(*)::BIGINT AS df
  FROM (SELECT DISTINCT file_id, line_no, term FROM dt) GROUP BY term),
n AS (SELECT count(*)::BIGINT AS n_docs FROM records),
idf AS (SELECT term, df, log10(n.n_docs::DOUBLE / df::DOUBLE) AS idf FROM dfr, n),
tfidf AS (
  SELECT tf.term, tf.doc_id, tf.tf, idf.df, tf.tf::DOUBLE * idf.idf AS weight
  FROM tf JOIN idf ON tf.term = idf.term)
"""

# ---------------------------------------------------------------- line corpus

SCAN_LINES_SQL = LINES_CTE + "SELECT file_id, line_no, sub_no::BIGINT AS sub_no, line FROM lines"

WHITESPACE_TOKENS_SQL = LINES_CTE + "SELECT file_id, line_no, sub_no::BIGINT AS sub_no, pos::BIGINT AS pos, word FROM ws"

WORD_INITIALS_SQL = LINES_CTE + (
    "SELECT file_id, line_no, sub_no::BIGINT AS sub_no, pos::BIGINT AS pos, letter FROM letters")

WORD_COUNT_SQL = LINES_CTE + "SELECT word, count(*)::BIGINT AS count FROM ws GROUP BY word"

LETTER_COUNT_SQL = LINES_CTE + "SELECT letter, count(*)::BIGINT AS count FROM letters GROUP BY letter"

TOP_WORDS_SQL = LINES_CTE + """, wc AS (SELECT word, count(*)::BIGINT AS count FROM ws GROUP BY word)
SELECT rank::INTEGER AS rank, word, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, word ASC) AS rank, word, count FROM wc)
WHERE rank <= 100"""

WORD_COUNT_BY_CORPUS_SQL = LINES_CTE + """SELECT c.name AS corpus, ws.word, count(*)::BIGINT AS count
FROM ws JOIN corpora c ON ws.corpus_id = c.corpus_id GROUP BY c.name, ws.word"""

LETTER_COUNT_BY_CORPUS_SQL = LINES_CTE + """SELECT c.name AS corpus, l.letter, count(*)::BIGINT AS count
FROM letters l JOIN corpora c ON l.corpus_id = c.corpus_id GROUP BY c.name, l.letter"""

TERM_COUNTS_SQL = LINES_CTE + """SELECT term, count(*)::BIGINT AS occurrences,
  count(DISTINCT (file_id, line_no, sub_no))::BIGINT AS n_lines
FROM lt GROUP BY term"""

LINE_TERMS_SQL = LINES_CTE + (
    "SELECT file_id, line_no, sub_no::BIGINT AS sub_no, pos::BIGINT AS pos, term FROM lt")

ORDERED_PAIRS_SQL = LINES_CTE + (
    "SELECT file_id, line_no, sub_no::BIGINT AS sub_no, i::BIGINT AS i, j::BIGINT AS j, w1, w2 FROM pairs")

COOCCURRENCE_PAIRS_SQL = LINES_CTE + "SELECT w1, w2, cnt FROM pc"

COOCCURRENCE_PAIRS_BY_CORPUS_SQL = LINES_CTE + """SELECT c.name AS corpus, p.w1, p.w2, count(*)::BIGINT AS cnt
FROM pairs p JOIN corpora c ON p.corpus_id = c.corpus_id GROUP BY c.name, p.w1, p.w2"""

COOCCURRENCE_STRIPES_SQL = LINES_CTE + """SELECT w1,
  map_from_entries(list(struct_pack(k := w2, v := cnt) ORDER BY w2)) AS stripe,
  count(*)::BIGINT AS stripe_size
FROM pc GROUP BY w1"""

COOCCURRENCE_FROM_STRIPES_SQL = LINES_CTE + """SELECT w1, w2, cnt,
  row_number() OVER (PARTITION BY w1 ORDER BY w2)::BIGINT AS rank
FROM pc"""

TERM_MARGINALS_SQL = LINES_CTE + "SELECT w1, marginal FROM marg"

RELATIVE_FREQUENCY_SQL = LINES_CTE + "SELECT w1, w2, cnt, rel_freq FROM rf"

RELATIVE_FREQUENCY_MIN_COUNT_SQL = LINES_CTE + "SELECT w1, w2, cnt, rel_freq FROM rf WHERE cnt >= 20"

RELATIVE_FREQUENCY_BY_CORPUS_SQL = LINES_CTE + """, cp AS (
  SELECT c.name AS corpus, p.w1, p.w2, count(*)::BIGINT AS cnt
  FROM pairs p JOIN corpora c ON p.corpus_id = c.corpus_id GROUP BY c.name, p.w1, p.w2)
SELECT corpus, w1, w2, cnt, cnt::DOUBLE / (sum(cnt) OVER (PARTITION BY corpus, w1))::DOUBLE AS rel_freq
FROM cp"""

TOP_RELATED_TERMS_SQL = LINES_CTE + """SELECT w1, rank::INTEGER AS rank, w2, cnt, rel_freq FROM (
  SELECT w1, w2, cnt, rel_freq,
         row_number() OVER (PARTITION BY w1 ORDER BY cnt DESC, w2 ASC) AS rank FROM rf)
WHERE rank <= 10"""

HEAVIEST_LINES_SQL = LINES_CTE + """, vol AS (
  SELECT file_id, line_no, sub_no, len(t)::BIGINT AS n_terms,
         (len(t)::BIGINT * (len(t)::BIGINT - 1) // 2)::BIGINT AS n_pairs FROM terms),
tot AS (SELECT sum(n_pairs) AS total FROM vol)
SELECT rank::INTEGER AS rank, file_id, line_no, sub_no::BIGINT AS sub_no, n_terms, n_pairs,
       n_pairs::DOUBLE / total::DOUBLE AS share
FROM (SELECT *, row_number() OVER (ORDER BY n_pairs DESC, file_id, line_no, sub_no) AS rank
      FROM vol, tot)
WHERE rank <= 100"""

CORPUS_SUMMARY_SQL = LINES_CTE + """, ls AS (
  SELECT corpus_id, count(DISTINCT file_id)::BIGINT AS n_files, count(*)::BIGINT AS n_lines,
         sum(len(regexp_extract_all(line, '{ws}')))::BIGINT AS n_tokens
  FROM lines GROUP BY corpus_id),
tp AS (
  SELECT corpus_id, sum(len(t)::BIGINT * (len(t)::BIGINT - 1) // 2)::BIGINT AS n_pairs,
         max(len(t))::BIGINT AS max_terms
  FROM terms GROUP BY corpus_id),
nw AS (SELECT corpus_id, count(DISTINCT word)::BIGINT AS n_words FROM ws GROUP BY corpus_id)
SELECT c.name AS corpus, coalesce(ls.n_files, 0)::BIGINT AS n_files, coalesce(ls.n_lines, 0)::BIGINT AS n_lines,
       coalesce(ls.n_tokens, 0)::BIGINT AS n_tokens, coalesce(nw.n_words, 0)::BIGINT AS n_words,
       coalesce(tp.n_pairs, 0)::BIGINT AS n_pairs, coalesce(tp.max_terms, 0)::BIGINT AS max_terms
FROM corpora c LEFT JOIN ls ON c.corpus_id = ls.corpus_id LEFT JOIN tp ON c.corpus_id = tp.corpus_id
LEFT JOIN nw ON c.corpus_id = nw.corpus_id
WHERE c.kind = 'lines'""".replace("{ws}", WS)

ORDER_BY_KEY_SQL = LINES_CTE + """, lc AS (SELECT letter, count(*)::BIGINT AS count FROM letters GROUP BY letter)
SELECT letter, count, row_number() OVER (ORDER BY letter)::BIGINT AS seq FROM lc"""

# ---------------------------------------------------------------- document corpus

SCAN_DOCUMENTS_SQL = DOCS_CTE + "SELECT file_id, line_no, doc_id, body FROM records"

QUARANTINED_DOCUMENTS_SQL = DOCS_CTE + """SELECT p.file_id, p.line_no, s.path, p.id_text, p.raw
FROM parsed p LEFT JOIN source_files s ON p.file_id = s.file_id WHERE NOT p.valid"""

DOCUMENT_TERMS_SQL = DOCS_CTE + "SELECT file_id, line_no, doc_id, pos::BIGINT AS pos, term FROM dt"

CORPUS_SIZE_SQL = DOCS_CTE + "SELECT n_docs FROM n"

TERM_FREQUENCY_SQL = DOCS_CTE + "SELECT term, doc_id, tf FROM tf"

DOCUMENT_FREQUENCY_SQL = DOCS_CTE + "SELECT term, df FROM dfr"

INVERSE_DOCUMENT_FREQUENCY_SQL = DOCS_CTE + "SELECT term, df, idf FROM idf"

TFIDF_SQL = DOCS_CTE + "SELECT term, doc_id, tf, df, weight FROM tfidf"

POSTINGS_LISTS_SQL = DOCS_CTE + """SELECT term, any_value(df)::BIGINT AS df,
  list(struct_pack(doc_id := doc_id, weight := weight) ORDER BY doc_id) AS postings
FROM tfidf GROUP BY term"""

DOCUMENT_KEYWORDS_SQL = DOCS_CTE + """SELECT doc_id, rank::INTEGER AS rank, term, weight FROM (
  SELECT doc_id, term, weight,
         row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term ASC) AS rank FROM tfidf)
WHERE rank <= 10"""

TFIDF_PER_CORPUS_SQL = DOCS_CTE + """, ctf AS (
  SELECT corpus_id, term, doc_id, count(*)::BIGINT AS tf FROM dt GROUP BY corpus_id, term, doc_id),
cdf AS (
  SELECT corpus_id, term, count(*)::BIGINT AS df
  FROM (SELECT DISTINCT corpus_id, file_id, line_no, term FROM dt) GROUP BY corpus_id, term),
cn AS (SELECT corpus_id, count(*)::BIGINT AS n_docs FROM records GROUP BY corpus_id)
SELECT c.name AS corpus, ctf.term, ctf.doc_id, ctf.tf, cdf.df,
       ctf.tf::DOUBLE * log10(cn.n_docs::DOUBLE / cdf.df::DOUBLE) AS weight
FROM ctf JOIN cdf ON ctf.corpus_id = cdf.corpus_id AND ctf.term = cdf.term
JOIN cn ON ctf.corpus_id = cn.corpus_id JOIN corpora c ON ctf.corpus_id = c.corpus_id"""

TFIDF_SEARCH_SQL = DOCS_CTE + f""", req AS (
  SELECT request_id, coalesce(top_k, 10) AS top_k,
         list_distinct(list_transform(regexp_extract_all(query, '{SPACE}'), lambda x: {_lower_root('x')})) AS qt
  FROM search_requests WHERE query IS NOT NULL),
rt AS (SELECT request_id, top_k, unnest(qt) AS term FROM req),
sc AS (
  SELECT rt.request_id, rt.top_k, t.doc_id, sum(t.weight) AS score
  FROM rt JOIN tfidf t ON rt.term = t.term GROUP BY rt.request_id, rt.top_k, t.doc_id)
SELECT request_id, rank::INTEGER AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id ASC) AS rank FROM sc)
WHERE rank <= top_k"""


CONCORDANCE_SQL = LINES_CTE + f""", ph AS (
  SELECT DISTINCT list_transform(regexp_extract_all(query, '{TERM}'), lambda x: {_lower_root('x')}) AS words
  FROM search_requests WHERE query IS NOT NULL)
SELECT array_to_string(words, ' ') AS phrase, lt.file_id, lt.line_no, lt.sub_no, lt.pos::BIGINT AS pos,
       coalesce(array_to_string(t[greatest(pos - 4, 1):pos], ' '), '') AS before,
       coalesce(array_to_string(t[pos + len(words) + 1:pos + len(words) + 5], ' '), '') AS after
FROM ph JOIN lt ON lt.term = words[1]
JOIN terms ON terms.file_id = lt.file_id AND terms.line_no = lt.line_no AND terms.sub_no = lt.sub_no
WHERE t[pos + 1:pos + len(words)] = words"""


PAIR_PMI_SQL = LINES_CTE + """, rm AS (SELECT w2, sum(cnt)::BIGINT AS right_marginal FROM pc GROUP BY w2),
tot AS (SELECT sum(cnt)::BIGINT AS p FROM pc)
SELECT pc.w1, pc.w2, pc.cnt,
       log2(pc.cnt::DOUBLE * tot.p::DOUBLE / (marg.marginal::DOUBLE * rm.right_marginal::DOUBLE)) AS pmi
FROM pc JOIN marg ON pc.w1 = marg.w1 JOIN rm ON pc.w2 = rm.w2, tot"""

VOCABULARY_GROWTH_SQL = LINES_CTE.replace(
    "SELECT DISTINCT ON (r.file_id, r.line_no) r.file_id, r.line_no, r.line, v.corpus_id",
    "SELECT DISTINCT ON (r.file_id, r.line_no) r.file_id, r.line_no, r.line, r.batch_id AS corpus_id",
).replace("WHERE r.line IS NOT NULL),", "WHERE r.line IS NOT NULL ORDER BY r.file_id, r.line_no, r.batch_id),") + """,
fw AS (SELECT word, min(corpus_id) AS batch_id FROM ws GROUP BY word),
pb AS (SELECT b.batch_id, count(fw.word)::BIGINT AS new_words
       FROM (SELECT DISTINCT batch_id FROM raw_lines) b LEFT JOIN fw ON b.batch_id = fw.batch_id GROUP BY b.batch_id)
SELECT batch_id::BIGINT AS batch_id, new_words,
       (sum(new_words) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS vocabulary
FROM pb"""


CORPUS_KEYWORDS_SQL = LINES_CTE + """,
o AS (SELECT corpus_id, term, count(*)::BIGINT AS count FROM lt GROUP BY corpus_id, term),
s AS (SELECT *, (sum(count) OVER (PARTITION BY term) - count)::BIGINT AS other_count,
             sum(count) OVER (PARTITION BY corpus_id)::DOUBLE AS c, sum(count) OVER ()::DOUBLE AS al FROM o),
e AS (SELECT *, al - c AS d, c * (count + other_count) / al AS e1, (al - c) * (count + other_count) / al AS e2
      FROM s WHERE al > c AND count * (al - c) > other_count * c),
k AS (SELECT *, 2 * (count * ln(count / e1) + CASE WHEN other_count = 0 THEN 0 ELSE other_count * ln(other_count / e2) END) AS keyness FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY corpus_id ORDER BY round(keyness, 6) DESC, encode(term)) AS rank FROM k)
SELECT corpus_id, rank::INT AS rank, term, count, other_count, keyness FROM r WHERE rank <= 100"""


# Records and weights of ``documents``, all pairs compared.
NEAR_DUPLICATE_DOCUMENTS_SQL = f"""WITH records AS (
  SELECT row_number() OVER () AS row, doc_id, translate(coalesce(text, ''), chr(13) || chr(10), '  ') AS body FROM documents),
dt AS (
  SELECT row, doc_id, unnest(list_transform(regexp_extract_all(body, '{SPACE}'), lambda x: {_lower_root('x')})) AS term
  FROM records),
tf AS (SELECT doc_id, term, count(*) AS tf FROM dt GROUP BY doc_id, term),
idf AS (
  SELECT term, log10((SELECT count(*) FROM records)::DOUBLE / count(DISTINCT row)) AS idf FROM dt GROUP BY term),
vec AS (SELECT doc_id, term, tf * idf AS w FROM tf JOIN idf USING (term) WHERE idf > 0),
unit AS (SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS w FROM vec)
SELECT a.doc_id, b.doc_id AS other_id, least(sum(a.w * b.w), 1.0) AS cosine
FROM unit a JOIN unit b ON a.term = b.term AND a.doc_id < b.doc_id
GROUP BY a.doc_id, b.doc_id HAVING sum(a.w * b.w) >= 0.8"""


def all_sql() -> dict[str, str]:
    """Report name -> its SQL statement, for every report that has one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out


# ---------------------------------------------------------------- sinks and whole programs

WORD_COUNT_JOB_SQL = WORD_COUNT_SQL
LETTER_COUNT_JOB_SQL = LETTER_COUNT_SQL
COOCCURRENCE_PAIRS_JOB_SQL = COOCCURRENCE_PAIRS_SQL
COOCCURRENCE_STRIPES_JOB_SQL = COOCCURRENCE_PAIRS_SQL
RELATIVE_FREQUENCY_JOB_SQL = LINES_CTE + "SELECT w1, w2, rel_freq FROM rf"
RELATIVE_FREQUENCY_PARTITIONED_JOB_SQL = RELATIVE_FREQUENCY_JOB_SQL
TFIDF_INDEX_JOB_SQL = DOCS_CTE + "SELECT term, doc_id, weight FROM tfidf"
SINK_KEY_VALUE_SQL = LINES_CTE + (
    "SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS record FROM ws GROUP BY word")

DOCUMENT_SIMILARITY_SQL = DOCS_CTE + """, vec AS (SELECT doc_id, term, weight FROM tfidf WHERE weight > 0),
nrm AS (SELECT doc_id, sqrt(sum(weight * weight)) AS norm FROM vec GROUP BY doc_id),
u AS (SELECT v.doc_id, v.term, v.weight / n.norm AS w FROM vec v JOIN nrm n ON v.doc_id = n.doc_id),
dots AS (
  SELECT a.doc_id, b.doc_id AS other_id, sum(a.w * b.w) AS cosine
  FROM u a JOIN u b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id)
SELECT doc_id, rank::INTEGER AS rank, other_id, least(cosine, 1.0) AS cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(cosine, 12) DESC, other_id) AS rank
  FROM dots WHERE cosine > 0)
WHERE rank <= 10"""
