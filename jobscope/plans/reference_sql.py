"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

The tables are registered as views under their own names: job_postings,
posting_feed and skill_vocabulary.  The cleaning and feature steps are one
chain of common table expressions shared by the queries below.
"""

from __future__ import annotations

# Text columns of a posting, in table order.
_TEXT_COLUMNS = (
    "agency", "posting_type", "business_title", "civil_service_title", "title_classification",
    "title_code_no", "level", "job_category", "full_time_part_time_indicator", "career_level",
    "salary_frequency", "work_location", "division_work_unit", "job_description",
    "minimum_qual_requirements", "preferred_skills", "additional_information", "to_apply",
    "hours_shift", "work_location_1", "recruitment_contact", "residency_requirement", "posting_date",
)

_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"

_DEFAULT_SKILLS_VALUES = (
    "('Python'), ('Java'), ('SQL'), ('AWS'), ('Azure'), ('Machine Learning'), ('Data Science'), "
    "('Cloud'), ('Kubernetes'), ('Docker'), ('AI'), ('Tableau'), ('Power BI'), ('Spark'), "
    "('Hadoop'), ('React'), ('Angular')"
)


def _features_cte(source: str, prefix: str = "") -> str:
    """CTEs {prefix}cleaned_rows and {prefix}features over a postings-shaped source table or CTE."""
    p = prefix
    cleaned_text = ",\n    ".join(f"trim(coalesce({c}, 'Unknown'), ' ') AS {c}" for c in _TEXT_COLUMNS)
    return f"""
{p}deduped AS (SELECT DISTINCT * FROM {source}),
{p}filled AS (
  SELECT * REPLACE (
    CASE WHEN salary_range_from IS NULL OR isnan(salary_range_from) THEN 0.0 ELSE salary_range_from END AS salary_range_from,
    CASE WHEN salary_range_to IS NULL OR isnan(salary_range_to) THEN 0.0 ELSE salary_range_to END AS salary_range_to)
  FROM {p}deduped
),
{p}cleaned_rows AS (
  SELECT * REPLACE (
    {cleaned_text})
  FROM {p}filled
  WHERE salary_range_from > 0 OR salary_range_to > 0
),
{p}dated AS (
  SELECT *, (salary_range_from + salary_range_to) / 2 AS __mid,
    CASE WHEN regexp_full_match(posting_date, '{_ISO_DATE}')
         THEN CAST(try_strptime(substr(posting_date, 1, 10), '%Y-%m-%d') AS DATE) END AS __day
  FROM {p}cleaned_rows
),
{p}features AS (
  SELECT * EXCLUDE (__mid, __day),
    __mid AS salary_midpoint,
    salary_range_to - salary_range_from AS salary_range_width,
    CASE WHEN __mid < 50000 THEN 'Entry-Level' WHEN __mid < 80000 THEN 'Mid-Level'
         WHEN __mid < 120000 THEN 'Senior-Level' ELSE 'Executive-Level' END AS salary_level,
    CAST(year(__day) AS INTEGER) AS posting_year,
    CAST(month(__day) AS INTEGER) AS posting_month,
    CASE WHEN __mid >= 100000 THEN 1 ELSE 0 END AS is_high_salary,
    CAST(length(business_title) AS INTEGER) AS title_length
  FROM {p}dated
)"""


POSTING_FEATURES_CTE = "WITH " + _features_cte("job_postings")

FEED_FEATURES_CTE = "WITH " + _features_cte("posting_feed")

NORMALIZE_NAMES_SQL = "SELECT * FROM job_postings"

CLEAN_POSTINGS_SQL = POSTING_FEATURES_CTE + "\nSELECT * FROM cleaned_rows"

POSTING_FEATURES_SQL = POSTING_FEATURES_CTE + "\nSELECT * FROM features"

CLEANING_AUDIT_SQL = """
WITH groups AS (
  SELECT count(*) AS copies,
    (coalesce(salary_range_from > 0 AND NOT isnan(salary_range_from), false)
     OR coalesce(salary_range_to > 0 AND NOT isnan(salary_range_to), false)) AS valid
  FROM job_postings GROUP BY ALL_COLUMNS
)
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS input_rows,
       CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid_rows,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS output_rows
FROM groups
""".replace(
    "GROUP BY ALL_COLUMNS",
    "GROUP BY job_id, agency, posting_type, number_of_positions, business_title, civil_service_title, "
    "title_classification, title_code_no, level, job_category, full_time_part_time_indicator, career_level, "
    "salary_range_from, salary_range_to, salary_frequency, work_location, division_work_unit, job_description, "
    "minimum_qual_requirements, preferred_skills, additional_information, to_apply, hours_shift, work_location_1, "
    "recruitment_contact, residency_requirement, posting_date, post_until, posting_updated, process_date",
)

DROP_SPARSE_COLUMNS_SQL = (
    "SELECT * EXCLUDE (hours_shift, work_location_1, recruitment_contact, post_until) FROM job_postings"
)

PROCESS_POSTINGS_SQL = POSTING_FEATURES_CTE + "\nSELECT * EXCLUDE (post_until) FROM features"

DROP_REDUNDANT_COLUMNS_SQL = POSTING_FEATURES_CTE + "\nSELECT * EXCLUDE (post_until, process_date) FROM features"

EXPORT_POSTINGS_FILES_SQL = PROCESS_POSTINGS_SQL

INGEST_POSTINGS_CSV_SQL = "SELECT * FROM job_postings"

SALARY_LEVEL_DISTRIBUTION_SQL = POSTING_FEATURES_CTE + """
SELECT salary_level, count(*) AS job_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM features GROUP BY salary_level"""

SALARY_LEVEL_BY_CATEGORY_SQL = POSTING_FEATURES_CTE + """
SELECT job_category, salary_level, count(*) AS job_count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY job_category) AS pct_of_category
FROM features GROUP BY job_category, salary_level"""

POSTINGS_PER_PERIOD_SQL = POSTING_FEATURES_CTE + """
SELECT posting_year, posting_month, count(*) AS job_count, avg(salary_midpoint) AS avg_salary
FROM features GROUP BY posting_year, posting_month"""

MONTHLY_POSTING_GROWTH_SQL = POSTING_FEATURES_CTE + """,
months AS (
  SELECT posting_year, posting_month, count(*) AS job_count, posting_year * 12 + posting_month - 1 AS idx
  FROM features WHERE posting_year IS NOT NULL GROUP BY posting_year, posting_month
)
SELECT m.posting_year, m.posting_month, m.job_count, p.job_count AS prev_count,
       m.job_count / p.job_count - 1 AS growth
FROM months m LEFT JOIN months p ON p.idx = m.idx - 1"""

HIGH_SALARY_SHARE_BY_CATEGORY_SQL = POSTING_FEATURES_CTE + """
SELECT job_category, count(*) AS job_count, count(*) FILTER (WHERE is_high_salary = 1) AS high_salary_count,
       100.0 * count(*) FILTER (WHERE is_high_salary = 1) / count(*) AS high_salary_pct
FROM features GROUP BY job_category"""

_SKILLS_CTE = f""",
skills(Skill) AS (VALUES {_DEFAULT_SKILLS_VALUES}),
matched AS (
  SELECT f.*, s.Skill FROM features f JOIN skills s ON contains(lower(f.job_description), lower(s.Skill))
)"""

TOP_SKILLS_SQL = POSTING_FEATURES_CTE + _SKILLS_CTE + """
SELECT Skill, avg(salary_midpoint) AS avg_salary, count(*) AS job_count
FROM matched GROUP BY Skill
HAVING count(*) > 5 AND avg(salary_midpoint) <> 0
ORDER BY avg_salary DESC, Skill"""

SKILL_PREMIUM_SQL = POSTING_FEATURES_CTE + _SKILLS_CTE + """
SELECT Skill, avg(salary_midpoint) AS avg_salary, count(*) AS job_count,
       avg(salary_midpoint) / nullif((SELECT avg(salary_midpoint) FROM features), 0) - 1 AS premium
FROM matched GROUP BY Skill
HAVING count(*) > 5 AND avg(salary_midpoint) <> 0
ORDER BY avg_salary DESC, Skill"""

SKILL_BY_CATEGORY_SQL = POSTING_FEATURES_CTE + _SKILLS_CTE + """
SELECT job_category, Skill, count(*) AS job_count, avg(salary_midpoint) AS avg_salary
FROM matched GROUP BY job_category, Skill"""

SKILL_TREND_SQL = POSTING_FEATURES_CTE + _SKILLS_CTE + """
SELECT posting_year, Skill, count(*) AS job_count, avg(salary_midpoint) AS avg_salary
FROM matched WHERE posting_year IS NOT NULL GROUP BY posting_year, Skill"""

SKILL_COOCCURRENCE_SQL = POSTING_FEATURES_CTE + f""",
skills(Skill) AS (VALUES {_DEFAULT_SKILLS_VALUES}),
numbered AS (SELECT row_number() OVER () AS __row, * FROM features),
matched AS (
  SELECT n.__row, n.salary_midpoint, s.Skill
  FROM numbered n JOIN skills s ON contains(lower(n.job_description), lower(s.Skill))
)
SELECT a.Skill AS skill_a, b.Skill AS skill_b, count(*) AS pair_count, avg(a.salary_midpoint) AS avg_salary
FROM matched a JOIN matched b ON a.__row = b.__row AND a.Skill < b.Skill
GROUP BY a.Skill, b.Skill"""

# A whole-word match of a term always contains the term's first run of letters
# and digits as a complete word of the text, so postings are joined to terms
# on that word and the exact pattern is tested on those pairs only.
_WHOLE_WORD_MATCHES = r"""
numbered AS (SELECT row_number() OVER () AS __row, * FROM features),
words AS (
  SELECT __row, salary_midpoint, lower(job_description) AS __text,
         unnest(list_distinct(string_split_regex(lower(job_description), '[^\p{L}\p{Nd}]+'))) AS word
  FROM numbered
),
term_words AS (SELECT *, regexp_extract(lower(__term), '[\p{L}\p{Nd}]+') AS first_word FROM terms),
matched AS (
  SELECT w.__row, w.salary_midpoint, t.* EXCLUDE (first_word)
  FROM words w JOIN term_words t ON w.word = t.first_word
  WHERE regexp_matches(w.__text, '(^|[^\p{L}\p{Nd}])\Q' || lower(t.__term) || '\E([^\p{L}\p{Nd}]|$)')
)"""

TOP_SKILLS_WHOLE_WORD_SQL = POSTING_FEATURES_CTE + f""",
terms AS (SELECT Skill, Skill AS __term FROM (VALUES {_DEFAULT_SKILLS_VALUES}) v(Skill)),""" + _WHOLE_WORD_MATCHES + """
SELECT Skill, avg(salary_midpoint) AS avg_salary, count(*) AS job_count
FROM matched GROUP BY Skill
HAVING count(*) > 5 AND avg(salary_midpoint) <> 0
ORDER BY avg_salary DESC, Skill"""

TOP_SKILLS_FROM_VOCABULARY_SQL = POSTING_FEATURES_CTE + """,
terms AS (SELECT skill_id, skill, family, skill AS __term FROM skill_vocabulary),""" + _WHOLE_WORD_MATCHES + """
SELECT skill_id, skill, family, avg(salary_midpoint) AS avg_salary, count(*) AS job_count
FROM matched GROUP BY skill_id, skill, family
HAVING count(*) > 5 AND avg(salary_midpoint) <> 0
ORDER BY avg_salary DESC, skill_id"""

SKILL_FLAGS_SQL = POSTING_FEATURES_CTE + """
SELECT job_id, posting_type, job_description,
  CASE WHEN contains(lower(job_description), 'python') THEN 1 ELSE 0 END AS has_python,
  CASE WHEN contains(lower(job_description), 'java') THEN 1 ELSE 0 END AS has_java,
  CASE WHEN contains(lower(job_description), 'sql') THEN 1 ELSE 0 END AS has_sql,
  CASE WHEN contains(lower(job_description), 'aws') THEN 1 ELSE 0 END AS has_aws,
  CASE WHEN contains(lower(job_description), 'azure') THEN 1 ELSE 0 END AS has_azure,
  CASE WHEN contains(lower(job_description), 'machine learning') THEN 1 ELSE 0 END AS has_machine_learning,
  CASE WHEN contains(lower(job_description), 'data science') THEN 1 ELSE 0 END AS has_data_science,
  CASE WHEN contains(lower(job_description), 'cloud') THEN 1 ELSE 0 END AS has_cloud,
  CASE WHEN contains(lower(job_description), 'kubernetes') THEN 1 ELSE 0 END AS has_kubernetes,
  CASE WHEN contains(lower(job_description), 'docker') THEN 1 ELSE 0 END AS has_docker,
  CASE WHEN contains(lower(job_description), 'ai') THEN 1 ELSE 0 END AS has_ai,
  CASE WHEN contains(lower(job_description), 'tableau') THEN 1 ELSE 0 END AS has_tableau,
  CASE WHEN contains(lower(job_description), 'power bi') THEN 1 ELSE 0 END AS has_power_bi,
  CASE WHEN contains(lower(job_description), 'spark') THEN 1 ELSE 0 END AS has_spark,
  CASE WHEN contains(lower(job_description), 'hadoop') THEN 1 ELSE 0 END AS has_hadoop,
  CASE WHEN contains(lower(job_description), 'react') THEN 1 ELSE 0 END AS has_react,
  CASE WHEN contains(lower(job_description), 'angular') THEN 1 ELSE 0 END AS has_angular
FROM features"""

_YEARLY = """,
yearly AS (
  SELECT {keys}posting_year, avg(salary_midpoint) AS avg_salary, count(*) AS job_count
  FROM features WHERE posting_year IS NOT NULL GROUP BY {keys}posting_year
),
latest AS (SELECT max(posting_year) AS last_year FROM yearly)"""

SALARY_TREND_SQL = POSTING_FEATURES_CTE + _YEARLY.format(keys="") + """
SELECT y.posting_year, y.avg_salary, y.job_count, y.avg_salary / nullif(p.avg_salary, 0) - 1 AS yoy_growth
FROM yearly y LEFT JOIN yearly p ON p.posting_year = y.posting_year - 1, latest
WHERE y.posting_year BETWEEN latest.last_year - 1 AND latest.last_year"""

SALARY_TREND_BY_CATEGORY_SQL = POSTING_FEATURES_CTE + _YEARLY.format(keys="job_category, ") + """
SELECT y.job_category, y.posting_year, y.avg_salary, y.job_count,
       y.avg_salary / nullif(p.avg_salary, 0) - 1 AS yoy_growth
FROM yearly y LEFT JOIN yearly p ON p.job_category = y.job_category AND p.posting_year = y.posting_year - 1, latest
WHERE y.posting_year BETWEEN latest.last_year - 1 AND latest.last_year"""

_RECENT = POSTING_FEATURES_CTE + """,
latest AS (SELECT max(posting_year) AS last_year FROM features)
SELECT {key}, count(*) AS job_count, avg(salary_midpoint) AS avg_salary
FROM features, latest
WHERE posting_year BETWEEN latest.last_year - 1 AND latest.last_year
GROUP BY {key} ORDER BY job_count DESC, {key}"""

RECENT_HIRING_SQL = _RECENT.replace("{key}", "agency")

RECENT_HIRING_BY_CATEGORY_SQL = _RECENT.replace("{key}", "job_category")

_DEGREES = """,
degrees AS (
  SELECT salary_midpoint,
    CASE WHEN contains(lower(minimum_qual_requirements), 'doctor') OR contains(lower(minimum_qual_requirements), 'ph.d') THEN 5
         WHEN contains(lower(minimum_qual_requirements), 'master') THEN 4
         WHEN contains(lower(minimum_qual_requirements), 'bachelor') OR contains(lower(minimum_qual_requirements), 'baccalaureate') THEN 3
         WHEN contains(lower(minimum_qual_requirements), 'associate') THEN 2
         WHEN contains(lower(minimum_qual_requirements), 'high school') THEN 1 END AS degree_level
  FROM features
)"""

DEGREE_PREMIUM_SQL = POSTING_FEATURES_CTE + _DEGREES + """,
levels AS (
  SELECT degree_level, avg(salary_midpoint) AS avg_salary, count(*) AS job_count
  FROM degrees WHERE degree_level IS NOT NULL GROUP BY degree_level
)
SELECT CAST(degree_level AS INTEGER) AS degree_level, avg_salary, job_count,
       avg_salary / nullif((SELECT avg_salary FROM levels WHERE degree_level = 3), 0) - 1 AS premium_over_bachelor
FROM levels"""

DEGREE_CORRELATION_SQL = POSTING_FEATURES_CTE + _DEGREES + """
SELECT count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_samp(degree_level) > 0 AND stddev_samp(salary_midpoint) > 0
       THEN covar_samp(degree_level, salary_midpoint) / (stddev_samp(degree_level) * stddev_samp(salary_midpoint)) END AS pearson_r
FROM degrees WHERE degree_level IS NOT NULL"""

ROBUST_SALARY_SQL = POSTING_FEATURES_CTE + """,
ranked AS (
  SELECT job_category, salary_midpoint,
    row_number() OVER (PARTITION BY job_category ORDER BY salary_midpoint) AS r,
    count(*) OVER (PARTITION BY job_category) AS n
  FROM features
)
SELECT job_category, count(*) AS job_count,
  CAST(median(salary_midpoint) AS DOUBLE) AS median_salary,
  avg(salary_midpoint) FILTER (WHERE r > floor(0.1 * n) AND r <= n - floor(0.1 * n)) AS trimmed_mean_salary
FROM ranked GROUP BY job_category"""

CATEGORY_SHARE_SQL = POSTING_FEATURES_CTE + """,
stats AS (SELECT job_category, count(*) AS job_count, avg(salary_midpoint) AS avg_salary FROM features GROUP BY job_category)
SELECT job_category, job_count, 100.0 * job_count / sum(job_count) OVER () AS share_pct, avg_salary,
       avg_salary / nullif(min(avg_salary) OVER (), 0) AS pay_ratio
FROM stats"""

_DISTRIBUTION = POSTING_FEATURES_CTE + """
SELECT {key}, avg(salary_midpoint) AS avg_salary, min(salary_range_from) AS min_salary,
       max(salary_range_to) AS max_salary, stddev_samp(salary_midpoint) AS salary_std_dev, count(*) AS job_count
FROM features GROUP BY {key} ORDER BY avg_salary DESC, {key}"""

SALARY_BY_CATEGORY_SQL = _DISTRIBUTION.replace("{key}", "job_category")

AGENCY_SALARY_SUMMARY_SQL = _DISTRIBUTION.replace("{key}", "agency")

CAREER_LEVEL_SALARY_SQL = _DISTRIBUTION.replace("{key}", "career_level")

TOP_CATEGORIES_SQL = POSTING_FEATURES_CTE + """
SELECT job_category, count(*) AS number_of_postings FROM features
GROUP BY job_category ORDER BY number_of_postings DESC, job_category LIMIT 10"""

SALARY_BY_QUALIFICATION_SQL = POSTING_FEATURES_CTE + """
SELECT minimum_qual_requirements, avg(salary_midpoint) AS avg_salary, count(*) AS job_count,
       min(salary_range_from) AS min_salary, max(salary_range_to) AS max_salary
FROM features GROUP BY minimum_qual_requirements
ORDER BY avg_salary DESC, minimum_qual_requirements LIMIT 15"""

QUALIFICATION_SALARY_SPAN_SQL = POSTING_FEATURES_CTE + """,
top AS (
  SELECT minimum_qual_requirements, avg(salary_midpoint) AS avg_salary,
         min(salary_range_from) AS min_salary, max(salary_range_to) AS max_salary
  FROM features GROUP BY minimum_qual_requirements
  ORDER BY avg_salary DESC, minimum_qual_requirements LIMIT 15
)
SELECT min(min_salary) AS min_salary, max(max_salary) AS max_salary FROM top"""

TOP_POSTING_PER_AGENCY_SQL = POSTING_FEATURES_CTE + """,
ranked AS (
  SELECT agency, business_title, job_category, salary_range_from, salary_range_to, salary_midpoint,
    row_number() OVER (PARTITION BY agency ORDER BY salary_range_to DESC, salary_range_from DESC,
                       business_title, job_category) AS r
  FROM features
)
SELECT agency, business_title, job_category, salary_range_from, salary_range_to, salary_midpoint
FROM ranked WHERE r = 1 ORDER BY salary_range_to DESC, agency"""

TOP_POSTINGS_PER_CATEGORY_SQL = POSTING_FEATURES_CTE + """,
ranked AS (
  SELECT job_category, agency, business_title, salary_range_from, salary_range_to, salary_midpoint,
    row_number() OVER (PARTITION BY job_category ORDER BY salary_range_to DESC, salary_range_from DESC,
                       business_title, agency) AS r
  FROM features
)
SELECT job_category, CAST(r AS INTEGER) AS rank, agency, business_title, salary_range_from, salary_range_to, salary_midpoint
FROM ranked WHERE r <= 3"""

TABLE_SHAPE_SQL = POSTING_FEATURES_CTE + """
SELECT 'input' AS stage, (SELECT count(*) FROM job_postings) AS row_count, 30 AS column_count
UNION ALL
SELECT 'output', (SELECT count(*) FROM features), 36"""

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
    for c in (
        "job_id", "agency", "posting_type", "number_of_positions", "business_title", "civil_service_title",
        "title_classification", "title_code_no", "level", "job_category", "full_time_part_time_indicator",
        "career_level", "salary_range_from", "salary_range_to", "salary_frequency", "work_location",
        "division_work_unit", "job_description", "minimum_qual_requirements", "preferred_skills",
        "additional_information", "to_apply", "hours_shift", "work_location_1", "recruitment_contact",
        "residency_requirement", "posting_date", "post_until", "posting_updated", "process_date",
    )
) + " FROM job_postings"

NULL_PROFILE_SQL = """
SELECT column_name, null_count,
       coalesce(100.0 * null_count / nullif((SELECT count(*) FROM job_postings), 0), 0.0) AS null_pct
FROM (UNPIVOT (""" + NULL_COUNTS_SQL + """) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

DUPLICATE_COUNT_SQL = """
SELECT CAST((SELECT count(*) FROM job_postings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_postings)) AS BIGINT)
  AS duplicate_rows"""

_KEY_VALUES = """
WITH long AS (
  SELECT 'job_category' AS column_name, job_category AS value FROM job_postings
  UNION ALL SELECT 'full_time_part_time_indicator', full_time_part_time_indicator FROM job_postings
  UNION ALL SELECT 'career_level', career_level FROM job_postings
  UNION ALL SELECT 'agency', agency FROM job_postings
)"""

CARDINALITY_SQL = _KEY_VALUES + """
SELECT column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_count
FROM long GROUP BY column_name"""

VALUE_COUNTS_SQL = _KEY_VALUES + """,
counts AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value)
SELECT column_name, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS r FROM counts
) WHERE r <= 10"""

QUALITY_METRICS_SQL = r"""
WITH flags AS (
  SELECT
    (salary_range_from IS NULL OR salary_range_to IS NULL OR isnan(salary_range_from) OR isnan(salary_range_to)) AS missing_salary,
    (coalesce(salary_range_from = 0, false) OR coalesce(salary_range_to = 0, false)) AS zero_salary,
    NOT (coalesce(salary_range_from > 0 AND NOT isnan(salary_range_from), false)
         OR coalesce(salary_range_to > 0 AND NOT isnan(salary_range_to), false)) AS invalid_salary,
    (""" + " OR ".join(
    f"coalesce(starts_with({c}, ' ') OR ends_with({c}, ' '), false)" for c in _TEXT_COLUMNS
) + f""") AS padded_text,
    (posting_date IS NOT NULL AND NOT coalesce(regexp_full_match(posting_date, '{_ISO_DATE}')
       AND try_strptime(substr(posting_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false)) AS bad_posting_date
  FROM job_postings
),
totals AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE missing_salary) AS missing_salary,
    count(*) FILTER (WHERE zero_salary) AS zero_salary,
    count(*) FILTER (WHERE invalid_salary) AS invalid_salary,
    (SELECT count(*) FROM job_postings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_postings)) AS duplicate_rows,
    count(*) FILTER (WHERE padded_text) AS padded_text,
    count(*) FILTER (WHERE bad_posting_date) AS bad_posting_date
  FROM flags
)
SELECT metric, CAST(violations AS BIGINT) AS violations, coalesce(100.0 * violations / nullif(n, 0), 0.0) AS pct
FROM (UNPIVOT totals ON missing_salary, zero_salary, invalid_salary, duplicate_rows, padded_text, bad_posting_date
      INTO NAME metric VALUE violations)"""

QUALITY_METRICS_PER_BATCH_SQL = """
SELECT batch_no, count(*) AS records, count(*) - count(DISTINCT record_id) AS repeated_records,
  count(*) FILTER (WHERE job_id IS NULL) AS missing_job_id,
  count(*) FILTER (WHERE salary_range_from IS NULL OR salary_range_to IS NULL OR isnan(salary_range_from) OR isnan(salary_range_to)) AS missing_salary,
  count(*) FILTER (WHERE NOT (coalesce(salary_range_from > 0 AND NOT isnan(salary_range_from), false)
                              OR coalesce(salary_range_to > 0 AND NOT isnan(salary_range_to), false))) AS invalid_salary,
  count(*) FILTER (WHERE posting_updated < arrived_at - INTERVAL 24 HOURS) AS late_records
FROM posting_feed GROUP BY batch_no"""

FEED_QUALITY_ALERTS_SQL = f"""
WITH quality AS ({QUALITY_METRICS_PER_BATCH_SQL}),
metrics AS (
  SELECT batch_no, 'records' AS metric, CAST(records AS DOUBLE) AS value FROM quality
  UNION ALL SELECT batch_no, 'repeated_records', 100.0::DOUBLE * repeated_records / records FROM quality
  UNION ALL SELECT batch_no, 'missing_job_id', 100.0::DOUBLE * missing_job_id / records FROM quality
  UNION ALL SELECT batch_no, 'missing_salary', 100.0::DOUBLE * missing_salary / records FROM quality
  UNION ALL SELECT batch_no, 'invalid_salary', 100.0::DOUBLE * invalid_salary / records FROM quality
  UNION ALL SELECT batch_no, 'late_records', 100.0::DOUBLE * late_records / records FROM quality
)
SELECT batch_no, metric, value, avg(value) OVER before AS usual,
  coalesce(count(*) OVER before >= 7 AND abs(value - avg(value) OVER before) > 3 * stddev_samp(value) OVER before
           AND abs(value - avg(value) OVER before) > 1, false) AS is_alert
FROM metrics
WINDOW before AS (PARTITION BY metric ORDER BY batch_no ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)"""

QUARANTINE_INVALID_POSTINGS_SQL = """
SELECT *, CASE WHEN job_id IS NULL THEN 'missing_job_id' ELSE 'invalid_salary' END AS reject_reason
FROM posting_feed
WHERE job_id IS NULL OR NOT (coalesce(salary_range_from > 0 AND NOT isnan(salary_range_from), false)
                             OR coalesce(salary_range_to > 0 AND NOT isnan(salary_range_to), false))"""

FEED_DEDUPLICATE_STREAM_SQL = "SELECT DISTINCT * FROM posting_feed"

INCREMENTAL_REFRESH_SQL = FEED_FEATURES_CTE + "\nSELECT * FROM features"

STREAM_CATEGORY_COUNTS_SQL = FEED_FEATURES_CTE + """
SELECT job_category, count(*) AS job_count FROM features GROUP BY job_category"""

STREAM_SALARY_BY_CATEGORY_SQL = FEED_FEATURES_CTE + """
SELECT job_category, avg(salary_midpoint) AS avg_salary, min(salary_range_from) AS min_salary,
       max(salary_range_to) AS max_salary, stddev_samp(salary_midpoint) AS salary_std_dev, count(*) AS job_count
FROM features GROUP BY job_category ORDER BY avg_salary DESC, job_category"""

ARRIVAL_WINDOW_COUNTS_SQL = """
WITH records AS (SELECT DISTINCT * FROM posting_feed)
SELECT CAST(CAST(arrived_at AS DATE) AS TIMESTAMP) AS window_start,
       CAST(CAST(arrived_at AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       count(*) AS record_count,
       count(*) FILTER (WHERE posting_updated < arrived_at - INTERVAL 24 HOURS) AS late_count
FROM records GROUP BY 1, 2"""

_VERSIONS = (
    "WITH "
    + _features_cte("job_postings", "snapshot_")
    + ",\nfeed_rows AS (SELECT * FROM posting_feed WHERE job_id IS NOT NULL),"
    + _features_cte("feed_rows", "feed_")
    + """,
versions AS (
  SELECT *, 0 AS version_source, CAST(NULL AS TIMESTAMP) AS version_arrived_at, CAST(NULL AS BIGINT) AS version_record_id
  FROM snapshot_features
  UNION ALL BY NAME
  SELECT * EXCLUDE (record_id, batch_no, arrived_at), 1 AS version_source, arrived_at AS version_arrived_at,
         record_id AS version_record_id
  FROM feed_features
)"""
)

# After the precedence columns, every other column (in table order) breaks ties, largest first.
_VERSION_TIES = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "agency", "number_of_positions", "business_title", "civil_service_title", "title_classification",
        "title_code_no", "level", "job_category", "full_time_part_time_indicator", "career_level",
        "salary_range_from", "salary_range_to", "salary_frequency", "work_location", "division_work_unit",
        "job_description", "minimum_qual_requirements", "preferred_skills", "additional_information", "to_apply",
        "hours_shift", "work_location_1", "recruitment_contact", "residency_requirement", "posting_date",
        "post_until", "process_date", "salary_midpoint", "salary_range_width", "salary_level", "posting_year",
        "posting_month", "is_high_salary", "title_length",
    )
)

_PRECEDENCE = "version_source DESC, version_arrived_at DESC NULLS LAST, version_record_id DESC NULLS LAST, " + _VERSION_TIES

LATEST_POSTINGS_UPSERT_SQL = _VERSIONS + f"""
SELECT * EXCLUDE (version_source, version_arrived_at, version_record_id, r) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, posting_type ORDER BY posting_updated DESC, {_PRECEDENCE}) AS r
  FROM versions
) WHERE r = 1"""

STREAM_UPSERT_POSTINGS_SQL = LATEST_POSTINGS_UPSERT_SQL

POSTING_CHANGE_LOG_SQL = _VERSIONS + f""",
per_version AS (
  SELECT job_id, posting_type, posting_updated, salary_midpoint, salary_range_to FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, posting_type, posting_updated ORDER BY {_PRECEDENCE}) AS r
    FROM versions
  ) WHERE r = 1
)
SELECT job_id, posting_type, posting_updated,
  CAST(row_number() OVER (PARTITION BY job_id, posting_type ORDER BY posting_updated) AS INTEGER) AS version,
  CAST(count(*) OVER (PARTITION BY job_id, posting_type) AS INTEGER) AS versions,
  row_number() OVER (PARTITION BY job_id, posting_type ORDER BY posting_updated) = count(*) OVER (PARTITION BY job_id, posting_type) AS is_current,
  salary_midpoint, salary_range_to
FROM per_version"""

SALARY_BY_FREQUENCY_SQL = POSTING_FEATURES_CTE + """
SELECT salary_frequency, count(*) AS job_count, avg(salary_range_from) AS avg_salary_from,
       avg(salary_range_to) AS avg_salary_to, avg(salary_midpoint) AS avg_salary,
       min(salary_range_from) AS min_salary, max(salary_range_to) AS max_salary
FROM features GROUP BY salary_frequency ORDER BY job_count DESC, salary_frequency"""

TITLE_DEMAND_TREND_SQL = POSTING_FEATURES_CTE + """,
yearly AS (
  SELECT civil_service_title, posting_year, count(*) AS job_count
  FROM features WHERE posting_year IS NOT NULL GROUP BY civil_service_title, posting_year
)
SELECT y.civil_service_title, y.posting_year, y.job_count, p.job_count AS prev_count,
       y.job_count / p.job_count - 1 AS growth
FROM yearly y LEFT JOIN yearly p
  ON p.civil_service_title = y.civil_service_title AND p.posting_year = y.posting_year - 1"""

POSTING_DURATION_SQL = POSTING_FEATURES_CTE + f""",
spans AS (
  SELECT agency, date_diff('day', CASE WHEN regexp_full_match(posting_date, '{_ISO_DATE}')
    THEN CAST(try_strptime(substr(posting_date, 1, 10), '%Y-%m-%d') AS DATE) END, post_until) AS days
  FROM features
)
SELECT agency, count(*) AS job_count, avg(days) AS avg_days, CAST(min(days) AS INTEGER) AS min_days,
       CAST(max(days) AS INTEGER) AS max_days
FROM spans WHERE days IS NOT NULL GROUP BY agency ORDER BY avg_days DESC, agency"""

_MIXED_DATE = f"""coalesce(
      CASE WHEN regexp_full_match(posting_date, '{_ISO_DATE}') THEN CAST(try_strptime(substr(posting_date, 1, 10), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(posting_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(posting_date, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(posting_date, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN CAST(try_strptime(posting_date, '%d-%b-%Y') AS DATE) END)"""

OPEN_POSTINGS_PER_DAY_SQL = POSTING_FEATURES_CTE + f""",
spans AS (
  SELECT agency, job_id, {_MIXED_DATE} AS first_day, least(post_until, CAST(process_date AS DATE)) AS last_day FROM cleaned_rows
),
days AS (
  SELECT agency, job_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans WHERE first_day <= last_day
)
SELECT day, agency, count(*) AS open_postings, count(DISTINCT job_id) AS open_jobs FROM days GROUP BY day, agency"""

_ANNUAL_MIDPOINT = (
    "salary_midpoint * CASE lower(salary_frequency) WHEN 'hourly' THEN 2080 WHEN 'daily' THEN 260 ELSE 1 END"
)

PAY_AGAINST_LAST_POSTING_SQL = POSTING_FEATURES_CTE + "," + _features_cte("posting_feed", "feed_") + f""",
offers AS (
  SELECT title_code_no, {_MIXED_DATE} AS last_posted, max({_ANNUAL_MIDPOINT}) AS last_midpoint
  FROM features WHERE {_MIXED_DATE} IS NOT NULL GROUP BY ALL
),
records AS (
  SELECT DISTINCT record_id, title_code_no, arrived_at, {_ANNUAL_MIDPOINT} AS salary_midpoint FROM feed_features
)
SELECT record_id, r.title_code_no, arrived_at, salary_midpoint, last_posted, last_midpoint,
  salary_midpoint / last_midpoint - 1 AS change
FROM records r ASOF LEFT JOIN offers o ON r.title_code_no = o.title_code_no AND r.arrived_at >= o.last_posted"""

COLUMN_DEPENDENCIES_SQL = POSTING_FEATURES_CTE + """,
numbered AS (SELECT row_number() OVER () AS id, CAST(COLUMNS(* EXCLUDE (post_until)) AS VARCHAR) FROM features),
long AS (SELECT id, name, value FROM numbered UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (id)))),
pairs AS (
  SELECT a.name AS determinant, b.name AS dependent, a.value, count(*) AS n
  FROM long a JOIN long b USING (id) WHERE a.name <> b.name
  GROUP BY determinant, dependent, a.value, b.value
),
per_value AS (SELECT determinant, dependent, value, sum(n) - max(n) AS exceptions FROM pairs GROUP BY ALL)
SELECT determinant, dependent, count(*) AS determinant_values, CAST(sum(exceptions) AS BIGINT) AS exceptions
FROM per_value GROUP BY determinant, dependent"""

POSTING_EXPIRY_NOTICES_SQL = """
WITH versions AS (
  SELECT job_id, trim(posting_type, ' ') AS posting_type, posting_updated, process_date AS delivered_at, post_until, trim(agency, ' ') AS agency
  FROM job_postings
  UNION ALL
  SELECT job_id, trim(posting_type, ' '), posting_updated, arrived_at, post_until, trim(agency, ' ') FROM posting_feed
),
midnights AS (
  SELECT DISTINCT job_id, posting_type, post_until AS day, CAST(post_until + 1 AS TIMESTAMP) AS midnight FROM versions
  WHERE post_until IS NOT NULL AND job_id IS NOT NULL AND post_until + 1 <= (SELECT max(arrived_at) FROM posting_feed)
),
in_force AS (
  SELECT m.job_id, m.posting_type, m.day, v.post_until, v.agency, row_number() OVER (
    PARTITION BY m.job_id, m.posting_type, m.day
    ORDER BY v.posting_updated DESC, v.delivered_at DESC, v.post_until DESC NULLS LAST, v.agency) AS place
  FROM midnights m JOIN versions v ON v.job_id = m.job_id AND v.posting_type = m.posting_type AND v.delivered_at < m.midnight
)
SELECT job_id, posting_type, post_until, agency FROM in_force WHERE place = 1 AND post_until = day"""

# Columns of job_postings with their Spark type names, in table order.
_POSTING_COLUMN_TYPES = (
    ("job_id", "bigint"), ("agency", "string"), ("posting_type", "string"), ("number_of_positions", "bigint"),
    ("business_title", "string"), ("civil_service_title", "string"), ("title_classification", "string"),
    ("title_code_no", "string"), ("level", "string"), ("job_category", "string"),
    ("full_time_part_time_indicator", "string"), ("career_level", "string"), ("salary_range_from", "double"),
    ("salary_range_to", "double"), ("salary_frequency", "string"), ("work_location", "string"),
    ("division_work_unit", "string"), ("job_description", "string"), ("minimum_qual_requirements", "string"),
    ("preferred_skills", "string"), ("additional_information", "string"), ("to_apply", "string"),
    ("hours_shift", "string"), ("work_location_1", "string"), ("recruitment_contact", "string"),
    ("residency_requirement", "string"), ("posting_date", "string"), ("post_until", "date"),
    ("posting_updated", "timestamp_ntz"), ("process_date", "timestamp_ntz"),
)

_COMPARED = [c for c, _ in _POSTING_COLUMN_TYPES if c not in ("job_id", "posting_type", "posting_updated", "process_date")]

REFRESH_CHANGE_REPORT_SQL = _VERSIONS + f""",
placed AS (
  SELECT *, row_number() OVER (PARTITION BY job_id, posting_type ORDER BY posting_updated DESC, {_PRECEDENCE}) AS place,
    row_number() OVER (PARTITION BY job_id, posting_type, version_source ORDER BY posting_updated DESC, {_PRECEDENCE}) AS own_place
  FROM versions
),
compared AS (
  SELECT n.job_id, n.posting_type, CASE WHEN o.job_id IS NULL THEN 'added' ELSE 'changed' END AS change,
    CASE WHEN o.job_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
      {", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _COMPARED)}
    ], lambda x: x IS NOT NULL) END AS changed_columns,
    o.salary_midpoint AS old_midpoint, n.salary_midpoint AS new_midpoint
  FROM (SELECT * FROM placed WHERE place = 1 AND version_source = 1) n
  LEFT JOIN (SELECT * FROM placed WHERE own_place = 1 AND version_source = 0) o
    ON o.job_id = n.job_id AND o.posting_type = n.posting_type
)
SELECT * FROM compared WHERE change = 'added' OR len(changed_columns) > 0"""

# Spark simple type name of a DuckDB column type, and the class of a Spark type name.
_SPARK_TYPE = """CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
  WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
  WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END"""

_KIND = """CASE WHEN {t} = 'string' THEN 'categorical' WHEN {t} IN ('int', 'bigint', 'float', 'double') THEN 'numerical'
  ELSE 'neither' END"""

COLUMN_CLASSES_SQL = f"""
WITH cols AS (
  SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, {_SPARK_TYPE} AS data_type
  FROM information_schema.columns WHERE table_name = 'job_postings'
)
SELECT column_name, position, data_type, {_KIND.format(t="data_type")} AS kind FROM cols"""

VALIDATE_SCHEMA_SQL = f"""
WITH required(column_name, expected) AS (VALUES
  ('salary_range_from', 'numeric'), ('salary_range_to', 'numeric'), ('job_category', 'string'),
  ('agency', 'string'), ('business_title', 'string'), ('minimum_qual_requirements', 'string'),
  ('posting_date', 'string')),
found AS (
  SELECT column_name, {_SPARK_TYPE} AS found_type FROM information_schema.columns WHERE table_name = 'job_postings'
)
SELECT r.column_name, r.expected, f.found_type,
  coalesce(CASE r.expected WHEN 'numeric' THEN f.found_type IN ('int', 'bigint', 'float', 'double')
                           ELSE f.found_type = 'string' END, false) AS ok
FROM required r LEFT JOIN found f ON f.column_name = r.column_name"""

SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    (
        f"SELECT '{c}' AS column_name, count({c}) AS value_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, "
        f"NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number, min({c}) AS min_text, max({c}) AS max_text "
        f"FROM job_postings"
    )
    if t == "string"
    else (
        f"SELECT '{c}' AS column_name, count({c}) AS value_count, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min_number, max({c}::DOUBLE) AS max_number, "
        f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM job_postings"
    )
    for c, t in _POSTING_COLUMN_TYPES
    if t in ("string", "bigint", "double")
)

PROFILE_RAW_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    + ("'categorical'" if t == "string" else "'numerical'" if t in ("bigint", "double") else "'neither'")
    + f" AS kind, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"coalesce(100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0), 0.0) AS null_pct, "
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM job_postings"
    for c, t in _POSTING_COLUMN_TYPES
)

# Queries with reference SQL, by name.
QUERIES = {
    "normalize_names": NORMALIZE_NAMES_SQL,
    "clean_postings": CLEAN_POSTINGS_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "drop_sparse_columns": DROP_SPARSE_COLUMNS_SQL,
    "drop_redundant_columns": DROP_REDUNDANT_COLUMNS_SQL,
    "posting_features": POSTING_FEATURES_SQL,
    "salary_level_distribution": SALARY_LEVEL_DISTRIBUTION_SQL,
    "salary_level_by_category": SALARY_LEVEL_BY_CATEGORY_SQL,
    "postings_per_period": POSTINGS_PER_PERIOD_SQL,
    "monthly_posting_growth": MONTHLY_POSTING_GROWTH_SQL,
    "high_salary_share_by_category": HIGH_SALARY_SHARE_BY_CATEGORY_SQL,
    "skill_by_category": SKILL_BY_CATEGORY_SQL,
    "skill_trend": SKILL_TREND_SQL,
    "skill_cooccurrence": SKILL_COOCCURRENCE_SQL,
    "top_skills_whole_word": TOP_SKILLS_WHOLE_WORD_SQL,
    "top_skills_from_vocabulary": TOP_SKILLS_FROM_VOCABULARY_SQL,
    "salary_trend": SALARY_TREND_SQL,
    "salary_trend_by_category": SALARY_TREND_BY_CATEGORY_SQL,
    "recent_hiring": RECENT_HIRING_SQL,
    "recent_hiring_by_category": RECENT_HIRING_BY_CATEGORY_SQL,
    "degree_premium": DEGREE_PREMIUM_SQL,
    "degree_correlation": DEGREE_CORRELATION_SQL,
    "skill_premium": SKILL_PREMIUM_SQL,
    "robust_salary": ROBUST_SALARY_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "agency_salary_summary": AGENCY_SALARY_SUMMARY_SQL,
    "career_level_salary": CAREER_LEVEL_SALARY_SQL,
    "process_postings": PROCESS_POSTINGS_SQL,
    "ingest_postings_csv": INGEST_POSTINGS_CSV_SQL,
    "export_postings_files": EXPORT_POSTINGS_FILES_SQL,
    "incremental_refresh": INCREMENTAL_REFRESH_SQL,
    "latest_postings_upsert": LATEST_POSTINGS_UPSERT_SQL,
    "quarantine_invalid_postings": QUARANTINE_INVALID_POSTINGS_SQL,
    "stream_upsert_postings": STREAM_UPSERT_POSTINGS_SQL,
    "posting_change_log": POSTING_CHANGE_LOG_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "salary_by_category": SALARY_BY_CATEGORY_SQL,
    "salary_by_qualification": SALARY_BY_QUALIFICATION_SQL,
    "qualification_salary_span": QUALIFICATION_SALARY_SPAN_SQL,
    "top_posting_per_agency": TOP_POSTING_PER_AGENCY_SQL,
    "top_postings_per_category": TOP_POSTINGS_PER_CATEGORY_SQL,
    "top_skills": TOP_SKILLS_SQL,
    "skill_flags": SKILL_FLAGS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "cardinality": CARDINALITY_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "quality_metrics": QUALITY_METRICS_SQL,
    "feed_deduplicate_stream": FEED_DEDUPLICATE_STREAM_SQL,
    "stream_category_counts": STREAM_CATEGORY_COUNTS_SQL,
    "stream_salary_by_category": STREAM_SALARY_BY_CATEGORY_SQL,
    "arrival_window_counts": ARRIVAL_WINDOW_COUNTS_SQL,
    "quality_metrics_per_batch": QUALITY_METRICS_PER_BATCH_SQL,
    "column_classes": COLUMN_CLASSES_SQL,
    "validate_schema": VALIDATE_SCHEMA_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "profile_raw_table": PROFILE_RAW_TABLE_SQL,
    "salary_by_frequency": SALARY_BY_FREQUENCY_SQL,
    "title_demand_trend": TITLE_DEMAND_TREND_SQL,
    "posting_duration": POSTING_DURATION_SQL,
    "open_postings_per_day": OPEN_POSTINGS_PER_DAY_SQL,
    "pay_against_last_posting": PAY_AGAINST_LAST_POSTING_SQL,
    "column_dependencies": COLUMN_DEPENDENCIES_SQL,
    "posting_expiry_notices": POSTING_EXPIRY_NOTICES_SQL,
    "feed_quality_alerts": FEED_QUALITY_ALERTS_SQL,
    "refresh_change_report": REFRESH_CHANGE_REPORT_SQL,
}
