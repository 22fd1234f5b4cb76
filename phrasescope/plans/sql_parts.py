"""Building blocks of the reference SQL that states what the jobs return.

The SQL runs in DuckDB over the same tables (registered as views under their
table names) and is written directly from the definitions of the model, with
none of the distributed-plan shaping of the Spark jobs. Tests compare the two.

Tokens: lowercase, delete every Unicode punctuation character, collapse runs of
space, tab, line feed, vertical tab, form feed and carriage return to one
space, split at spaces and drop empty pieces.
"""

from __future__ import annotations

PUNCT = r"'\p{P}'"
WS_RUN = r"'[ \t\n\v\f\r]+'"


def normalized(col: str) -> str:
    return f"regexp_replace(regexp_replace(lower(coalesce({col}, '')), {PUNCT}, '', 'g'), {WS_RUN}, ' ', 'g')"


def tokens(col: str) -> str:
    return f"list_filter(regexp_split_to_array({normalized(col)}, ' '), lambda x: x <> '')"


def stop_cte(where: str = "list_name = 'stop_de'", substring: bool = False, words: tuple[str, ...] | None = None) -> str:
    """CTE ``stop(word)``: the stop set, or for the substring test all substrings of it."""
    if words is not None:
        base = " UNION ".join(f"SELECT '{w}' AS word" for w in words)
    else:
        base = (
            "SELECT DISTINCT w AS word FROM (SELECT unnest(regexp_split_to_array("
            f"lower(replace(line, chr(65279), '')), {WS_RUN})) AS w FROM stop_word_lines WHERE {where}) s "
            "WHERE w <> ''"
        )
    if not substring:
        return f"stop AS MATERIALIZED ({base})"
    return (
        f"stop_base AS MATERIALIZED ({base}),\n"
        "stop AS MATERIALIZED (SELECT DISTINCT substring(word, i, l) AS word FROM stop_base, "
        "generate_series(1, length(word)) a(i), generate_series(1, length(word) - i + 1) b(l))"
    )


def ngram_ctes(prefix: str, source: str, keys: str, text_col: str) -> str:
    """CTEs ``{prefix}_occ``, ``{prefix}_uni(keys, word, n)``, ``{prefix}_bi(keys, w1, w2, n)``.

    ``source`` is a relation with columns ``keys`` and ``text_col``; each of its
    rows is one row of the corpus (bigrams never cross rows).
    """
    k = f"{keys}, " if keys else ""
    g = "GROUP BY ALL"
    return f"""{prefix}_tok AS MATERIALIZED (SELECT {k}{tokens(text_col)} AS t FROM {source}),
{prefix}_occ AS MATERIALIZED (SELECT {k}t[i] AS w, t[i + 1] AS nx FROM {prefix}_tok, generate_series(1, len(t)) g(i)),
{prefix}_uni AS MATERIALIZED (SELECT {k}w AS word, count(*)::BIGINT AS n FROM {prefix}_occ
  WHERE w NOT IN (SELECT word FROM stop) {g}),
{prefix}_bi AS MATERIALIZED (SELECT {k}w AS w1, nx AS w2, count(*)::BIGINT AS n FROM {prefix}_occ
  WHERE nx IS NOT NULL AND w NOT IN (SELECT word FROM stop) AND nx NOT IN (SELECT word FROM stop) {g})"""


def distinct_pages_cte(columns: str = "text") -> str:
    cols = ", ".join(f"any_value({c}) AS {c}" for c in columns.split(", "))
    return f"pages AS MATERIALIZED (SELECT id, {cols} FROM crawl_pages GROUP BY id)"


def keyword_background_ctes(word_counts: str, k: int = 20) -> str:
    """CTEs ``top(rank, word, n)``, ``bg_uni(word, n)``, ``bg_bi(w1, w2, n)`` of the keyword background."""
    return f"""top AS MATERIALIZED (SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n::BIGINT AS n
  FROM (SELECT word, sum(n) AS n FROM {word_counts} GROUP BY word) ORDER BY n DESC, word LIMIT {k}),
bg_uni AS MATERIALIZED (SELECT word, 1::BIGINT AS n FROM top),
bg_bi AS MATERIALIZED (SELECT a.word AS w1, b.word AS w2, 1::BIGINT AS n FROM top a JOIN top b ON b.rank = a.rank + 1)"""


def document_model_ctes(fg: str, key: str, compat: bool = False, match_source: str | None = None) -> str:
    """CTEs scoring every document of ``{fg}_uni`` / ``{fg}_bi`` against ``bg_uni`` / ``bg_bi``.

    Ends with ``doc_phrases(key, w1, w2, fg_count, bg_count, phraseness,
    informativeness, score)`` and ``doc_scores(key, score, matched)`` over the
    documents that have phrases. With ``compat``, ``v1 = |FG1| + |BG2|`` and the
    matched phrases are those of FG2 union BG2 that are substrings of
    ``match_source(key, match_text)``.
    """
    v1 = "tu.m1 + bgs.b2" if compat else "bgs.b1 + tu.new1"
    if compat:
        cand = f"""cand AS MATERIALIZED (
  SELECT m.{key}, c.w1, c.w2 FROM {match_source} m JOIN {fg}_bi c ON c.{key} = m.{key}
  WHERE contains(m.match_text, c.w1 || ' ' || c.w2)
  UNION
  SELECT m.{key}, c.w1, c.w2 FROM {match_source} m CROSS JOIN bg_bi c
  WHERE contains(m.match_text, c.w1 || ' ' || c.w2)),
aligned AS MATERIALIZED (SELECT cand.{key}, cand.w1, cand.w2, coalesce(f.n, 0) AS fg_count, coalesce(b.n, 0) AS bg_count
  FROM cand LEFT JOIN {fg}_bi f ON f.{key} = cand.{key} AND f.w1 = cand.w1 AND f.w2 = cand.w2
  LEFT JOIN bg_bi b ON b.w1 = cand.w1 AND b.w2 = cand.w2),"""
    else:
        cand = f"""aligned AS MATERIALIZED (SELECT f.{key}, f.w1, f.w2, f.n AS fg_count, coalesce(b.n, 0) AS bg_count
  FROM {fg}_bi f LEFT JOIN bg_bi b ON b.w1 = f.w1 AND b.w2 = f.w2),"""
    return f"""bgs AS MATERIALIZED (SELECT (SELECT count(*) FROM bg_bi) AS b2, (SELECT coalesce(sum(n), 0) FROM bg_bi) AS n2_bg,
  (SELECT count(*) FROM bg_uni) AS b1),
tb AS MATERIALIZED (SELECT f.{key}, sum(f.n) AS n2_fg, count(*) FILTER (WHERE b.w1 IS NULL) AS new2
  FROM {fg}_bi f LEFT JOIN bg_bi b ON b.w1 = f.w1 AND b.w2 = f.w2 GROUP BY f.{key}),
tu AS MATERIALIZED (SELECT {key}, sum(n) AS n1_fg, count(*) AS m1,
  count(*) FILTER (WHERE word NOT IN (SELECT word FROM bg_uni)) AS new1 FROM {fg}_uni GROUP BY {key}),
tot AS MATERIALIZED (SELECT tu.{key}, bgs.b2 + coalesce(tb.new2, 0) AS v2, coalesce(tb.n2_fg, 0) AS n2_fg,
  bgs.n2_bg, {v1} AS v1, tu.n1_fg
  FROM tu LEFT JOIN tb ON tb.{key} = tu.{key} CROSS JOIN bgs),
{cand}
probs AS MATERIALIZED (SELECT a.{key}, a.w1, a.w2, a.fg_count, a.bg_count,
  (a.fg_count + 1.0) / (t.v2 + t.n2_fg) AS p_fg, (a.bg_count + 1.0) / (t.v2 + t.n2_bg) AS p_bg,
  (coalesce(u1.n, 0) + 1.0) / (t.v1 + t.n1_fg) AS p_w1, (coalesce(u2.n, 0) + 1.0) / (t.v1 + t.n1_fg) AS p_w2,
  ((coalesce(u1.n, 0) + 1.0) * (coalesce(u2.n, 0) + 1.0)) / ((t.v1 + t.n1_fg)::DOUBLE * (t.v1 + t.n1_fg)) AS p_indep
  FROM aligned a JOIN tot t ON t.{key} = a.{key}
  LEFT JOIN {fg}_uni u1 ON u1.{key} = a.{key} AND u1.word = a.w1
  LEFT JOIN {fg}_uni u2 ON u2.{key} = a.{key} AND u2.word = a.w2),
doc_phrases AS MATERIALIZED (SELECT {key}, w1, w2, w1 || ' ' || w2 AS phrase, fg_count, bg_count,
  p_fg * ln(p_fg / p_indep) AS phraseness, p_fg * ln(p_fg / p_bg) AS informativeness,
  p_fg * ln(p_fg / p_indep) + p_fg * ln(p_fg / p_bg) AS score FROM probs),
doc_scores AS MATERIALIZED (SELECT {key}, sum(score::DECIMAL(38, 18))::DOUBLE / count(*) AS score,
  count(*)::BIGINT AS matched FROM doc_phrases GROUP BY {key})"""


def ranked_select(base: str, key: str, extra: str = "") -> str:
    """Every key of ``base`` with its score (0.0 without phrases), matched and rank."""
    return f"""SELECT b.{key}{extra}, coalesce(d.score, 0.0) AS score, coalesce(d.matched, 0)::BIGINT AS matched,
  (row_number() OVER (ORDER BY coalesce(d.score, 0.0) DESC, b.{key}))::INTEGER AS rank
FROM {base} b LEFT JOIN doc_scores d ON d.{key} = b.{key}"""


def group_model_ctes(source: str, group: str) -> str:
    """CTEs scoring every group of ``source(id, g, text)`` against all rows outside it.

    Needs ``stop``. Ends with ``grp_scored(g, w1, w2, phrase, fg_count, bg_count,
    phraseness, informativeness, score)`` over the phrases with a positive count
    in their group.
    """
    return f"""{ngram_ctes('gp', source, 'id, g', 'text')},
gb AS MATERIALIZED (SELECT g, w1, w2, sum(n)::BIGINT AS n FROM gp_bi GROUP BY g, w1, w2),
allb AS MATERIALIZED (SELECT w1, w2, sum(n)::BIGINT AS total FROM gp_bi GROUP BY w1, w2),
gu AS MATERIALIZED (SELECT g, word, sum(n)::BIGINT AS n FROM gp_uni GROUP BY g, word),
sc AS MATERIALIZED (SELECT (SELECT count(*) FROM allb) AS all2, (SELECT coalesce(sum(total), 0) FROM allb) AS n2_all,
  (SELECT count(DISTINCT word) FROM gp_uni) AS all1),
pgt AS MATERIALIZED (SELECT u.g, u.n1_fg, coalesce(b.n2_fg, 0) AS n2_fg FROM
  (SELECT g, sum(n) AS n1_fg FROM gu WHERE g IS NOT NULL GROUP BY g) u
  LEFT JOIN (SELECT g, sum(n) AS n2_fg FROM gb WHERE g IS NOT NULL GROUP BY g) b USING (g)),
gprobs AS MATERIALIZED (SELECT b.g, b.w1, b.w2, b.n AS fg_count, a.total - b.n AS bg_count,
  (b.n + 1.0) / (sc.all2 + t.n2_fg) AS p_fg, (a.total - b.n + 1.0) / (sc.all2 + sc.n2_all - t.n2_fg) AS p_bg,
  (coalesce(u1.n, 0) + 1.0) / (sc.all1 + t.n1_fg) AS p_w1, (coalesce(u2.n, 0) + 1.0) / (sc.all1 + t.n1_fg) AS p_w2,
  ((coalesce(u1.n, 0) + 1.0) * (coalesce(u2.n, 0) + 1.0)) / ((sc.all1 + t.n1_fg)::DOUBLE * (sc.all1 + t.n1_fg)) AS p_indep
  FROM gb b JOIN allb a USING (w1, w2) JOIN pgt t ON t.g = b.g CROSS JOIN sc
  LEFT JOIN gu u1 ON u1.g = b.g AND u1.word = b.w1 LEFT JOIN gu u2 ON u2.g = b.g AND u2.word = b.w2
  WHERE b.g IS NOT NULL),
grp_scored AS MATERIALIZED (SELECT g, w1, w2, w1 || ' ' || w2 AS phrase, fg_count, bg_count,
  p_fg * ln(p_fg / p_indep) AS phraseness, p_fg * ln(p_fg / p_bg) AS informativeness,
  p_fg * ln(p_fg / p_indep) + p_fg * ln(p_fg / p_bg) AS score FROM gprobs)"""


def two_corpus_model_ctes(source: str) -> str:
    """CTEs of the phrase model for ``source(id, is_fg, text)``; ends with ``scored``. Needs ``stop``."""
    return f"""{ngram_ctes('tc', source, 'id, is_fg', 'text')},
bi AS MATERIALIZED (SELECT w1, w2, coalesce(sum(n) FILTER (WHERE is_fg), 0)::BIGINT AS fg_count,
  coalesce(sum(n) FILTER (WHERE NOT is_fg), 0)::BIGINT AS bg_count FROM tc_bi GROUP BY w1, w2),
uni AS MATERIALIZED (SELECT word, coalesce(sum(n) FILTER (WHERE is_fg), 0)::BIGINT AS fg_count FROM tc_uni GROUP BY word),
tot AS MATERIALIZED (SELECT (SELECT count(*) FROM bi) AS v2, (SELECT sum(fg_count) FROM bi) AS n2_fg,
  (SELECT sum(bg_count) FROM bi) AS n2_bg, (SELECT count(*) FROM uni) AS v1, (SELECT sum(fg_count) FROM uni) AS n1_fg),
probs AS MATERIALIZED (SELECT b.w1, b.w2, b.fg_count, b.bg_count, (b.fg_count + 1.0) / (v2 + n2_fg) AS p_fg,
  (b.bg_count + 1.0) / (v2 + n2_bg) AS p_bg, (coalesce(u1.fg_count, 0) + 1.0) / (v1 + n1_fg) AS p_w1,
  (coalesce(u2.fg_count, 0) + 1.0) / (v1 + n1_fg) AS p_w2,
  ((coalesce(u1.fg_count, 0) + 1.0) * (coalesce(u2.fg_count, 0) + 1.0)) / ((v1 + n1_fg)::DOUBLE * (v1 + n1_fg)) AS p_indep
  FROM bi b LEFT JOIN uni u1 ON u1.word = b.w1 LEFT JOIN uni u2 ON u2.word = b.w2 CROSS JOIN tot),
scored AS MATERIALIZED (SELECT *, w1 || ' ' || w2 AS phrase, p_fg * ln(p_fg / p_indep) AS phraseness,
  p_fg * ln(p_fg / p_bg) AS informativeness,
  p_fg * ln(p_fg / p_indep) + p_fg * ln(p_fg / p_bg) AS score FROM probs)"""
