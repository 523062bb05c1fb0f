"""Reference SQL (DuckDB dialect) of the study jobs.

Each constant computes the same result as the job of the same name, written
directly from the definition of the result over the raw tables (registered
as views under their table names).  They are plain, single-machine
statements meant for checking the distributed jobs on small data: they use
global windows and pair self-joins that the Spark jobs avoid on purpose.
"""

from __future__ import annotations

# Decimal text, matched in full: sign, digits, fraction, exponent, spaces.
_DECIMAL = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _num(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '{_DECIMAL}') "
        f"THEN TRY_CAST(regexp_replace({column}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


_CODED = f"""
parsed AS (
  SELECT *, {_num('smoking_amount')} AS amount_v, {_num('days_to_birth')} AS days_v,
         {_num('age_at_diagnosis')} AS diag_v
  FROM clinical_records
),
coded AS (
  SELECT *,
    CASE WHEN gender = 'Male' THEN 0.0 ELSE 1.0 END AS c_gender,
    CASE WHEN t_stage = 'T0' THEN 0.0 WHEN t_stage IN ('T1', 'T1a', 'T1b') THEN 0.25
         WHEN t_stage IN ('T2', 'T2a', 'T2b') THEN 0.5 WHEN t_stage = 'T3' THEN 0.75
         WHEN t_stage = 'T4' THEN 1.0 END AS c_tumor_size,
    CASE WHEN n_stage = 'N0' THEN 0.0 WHEN n_stage IN ('N1', 'N2', 'N3') THEN 1.0 END AS c_label,
    CASE WHEN smoking_category = 'Lifelong Non-smoker' THEN 0.0 WHEN amount_v > -10 THEN amount_v / 100.0 END AS c_smoking,
    -days_v / 36525.0 AS c_age,
    -days_v / 365.25 - diag_v AS c_tumor_age
  FROM parsed
),
checked AS (
  SELECT *,
    CASE WHEN c_smoking IS NULL THEN 'smoking_amount'
         WHEN days_v IS NULL THEN 'days_to_birth'
         WHEN diag_v IS NULL THEN 'age_at_diagnosis'
         WHEN c_label IS NULL THEN 'n_stage'
         WHEN c_tumor_size IS NULL THEN 't_stage' END AS reason
  FROM coded
),
clinical AS (
  SELECT patient_barcode, c_gender AS gender, c_tumor_size AS tumor_size, c_label AS label,
         c_smoking AS smoking, c_age AS age, c_tumor_age AS tumor_age
  FROM checked WHERE reason IS NULL
)"""

_LINKS = f"""{_CODED},
links AS (
  SELECT m.sample_file, c.gender, c.tumor_size, c.label, c.smoking, c.age, c.tumor_age
  FROM clinical c JOIN sample_files m
    ON length(m.sample_barcode) >= 12 AND substr(m.sample_barcode, 1, 12) = c.patient_barcode
)"""

_EXPRESSION = r"""
expr_checked AS (
  SELECT *,
    TRY_CAST(regexp_extract(gene_key, '^[^|]*\|([+-]?[0-9]+)(\||$)', 1) AS INTEGER) AS fid,
    CASE WHEN NOT coalesce(ends_with(sample_file, 'genes.normalized_results'), false) THEN 'suffix'
         WHEN TRY_CAST(regexp_extract(gene_key, '^[^|]*\|([+-]?[0-9]+)(\||$)', 1) AS INTEGER) IS NULL THEN 'gene_key'
         WHEN normalized_count IS NULL OR isnan(normalized_count) THEN 'count' END AS reason
  FROM expression_counts
),
measurements AS (
  SELECT sample_file, fid AS feature_id, normalized_count / 10000.0 AS value
  FROM expr_checked WHERE reason IS NULL
)"""

_FACTS = f"""{_LINKS},{_EXPRESSION},
joined AS (
  SELECT e.sample_file, e.feature_id, e.value, l.gender, l.tumor_size, l.label, l.smoking, l.age, l.tumor_age,
         row_number() OVER (PARTITION BY e.sample_file, e.feature_id
                            ORDER BY e.value, l.gender, l.tumor_size, l.label, l.smoking, l.age, l.tumor_age) AS rn
  FROM measurements e JOIN links l ON e.sample_file = l.sample_file
),
facts AS (
  SELECT sample_file, feature_id, value, gender, tumor_size, label, smoking, age, tumor_age FROM joined WHERE rn = 1
)"""

_CORRELATION = f"""{_FACTS},
correlation AS (
  SELECT feature_id,
         greatest(-1.0, least(1.0, covar_pop(value, label) / (stddev_pop(value) * stddev_pop(label)))) AS r
  FROM facts GROUP BY feature_id
  HAVING min(value) < max(value) AND min(label) < max(label)
)"""

_SELECTED = f"""{_CORRELATION},
selected AS (
  SELECT feature_id, r FROM correlation ORDER BY abs(r) DESC, feature_id LIMIT 100
),
k AS (SELECT count(*) AS k FROM selected)"""

_VECTORS = f"""{_SELECTED},
vectors AS (
  SELECT f.sample_file,
         list_concat([f.gender, f.age, f.smoking, f.tumor_size, f.tumor_age],
                     list(f.value ORDER BY f.feature_id)) AS features,
         f.label
  FROM facts f JOIN selected s ON f.feature_id = s.feature_id
  GROUP BY f.sample_file, f.gender, f.age, f.smoking, f.tumor_size, f.tumor_age, f.label
  HAVING count(*) = (SELECT k FROM k)
)"""

_INDEXED = f"""{_VECTORS},
indexed AS (
  SELECT sample_file, features, label,
         row_number() OVER (ORDER BY md5('' || sample_file), sample_file) AS row_index,
         count(*) OVER () AS n
  FROM vectors
),
holdout AS (
  SELECT *, CASE WHEN row_index < floor(n * CAST(0.2 AS DOUBLE)) THEN 'test' ELSE 'train' END AS split FROM indexed
),
folds AS (
  SELECT *, 1 + CAST((n * 1) // 5 < row_index AS INTEGER) + CAST((n * 2) // 5 < row_index AS INTEGER)
           + CAST((n * 3) // 5 < row_index AS INTEGER) + CAST((n * 4) // 5 < row_index AS INTEGER) AS fold
  FROM indexed
)"""

_PAIRS = f"""{_VECTORS},
gene_values AS (
  SELECT v.sample_file, s.feature_id, v.features[5 + s.pos] AS x
  FROM vectors v,
       (SELECT feature_id, row_number() OVER (ORDER BY feature_id) AS pos FROM selected) s
),
pairs AS (
  SELECT a.feature_id AS src, b.feature_id AS dst,
         greatest(-1.0, least(1.0, covar_pop(a.x, b.x) / (stddev_pop(a.x) * stddev_pop(b.x)))) AS r
  FROM gene_values a JOIN gene_values b ON a.sample_file = b.sample_file AND a.feature_id < b.feature_id
  GROUP BY a.feature_id, b.feature_id
  HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
),
groups AS (
  SELECT feature_id, r, CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS network FROM selected WHERE r <> 0
),
networks AS (
  SELECT network, 'node' AS element, feature_id AS node1, CAST(NULL AS INTEGER) AS node2,
         (abs(r) - 0.16) * 200 AS weight, CAST(sign(r) AS INTEGER) AS signum
  FROM groups
  UNION ALL
  SELECT g1.network, 'edge', p.src, p.dst, p.r, CAST(NULL AS INTEGER)
  FROM pairs p JOIN groups g1 ON p.src = g1.feature_id JOIN groups g2 ON p.dst = g2.feature_id
  WHERE g1.network = g2.network AND NOT isnan(p.r) AND abs(p.r) > 0.5
)"""

_RANKED_SCORES = """
score_counts AS (
  SELECT model, regularization, run, {extra} score,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM fold_scores WHERE score IS NOT NULL
  GROUP BY model, regularization, run, {extra} score
),
ranked AS (
  SELECT *,
    coalesce(sum(neg) OVER (PARTITION BY model, regularization, run, {extra} true ORDER BY score
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
    coalesce(sum(pos) OVER (PARTITION BY model, regularization, run, {extra} true ORDER BY score
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
    sum(pos) OVER (PARTITION BY model, regularization, run, {extra} true) AS p_total,
    sum(neg) OVER (PARTITION BY model, regularization, run, {extra} true) AS n_total
  FROM score_counts
)"""


def _auc(extra: str) -> str:
    groups = f"model, regularization, run, {extra}"
    return f"""WITH {_RANKED_SCORES.format(extra=extra)}
SELECT {groups.rstrip(', ')}, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM ranked GROUP BY {groups.rstrip(', ')}"""


PREPARE_CLINICAL = f"WITH {_CODED}\nSELECT * FROM clinical"

CLINICAL_REJECTS = f"""WITH {_CODED}
SELECT patient_barcode, gender, t_stage, n_stage, smoking_category, smoking_amount, days_to_birth,
       age_at_diagnosis, form_completed_at, reason
FROM checked WHERE reason IS NOT NULL"""

CLINICAL_VALUE_PROFILE = """
SELECT 'gender' AS field, gender AS value, count(*) AS rows FROM clinical_records GROUP BY gender
UNION ALL SELECT 't_stage', t_stage, count(*) FROM clinical_records GROUP BY t_stage
UNION ALL SELECT 'n_stage', n_stage, count(*) FROM clinical_records GROUP BY n_stage
UNION ALL SELECT 'smoking_category', smoking_category, count(*) FROM clinical_records GROUP BY smoking_category"""

LINK_CLINICAL_TO_FILES = f"WITH {_LINKS}\nSELECT * FROM links"

LOAD_EXPRESSION = f"WITH {_EXPRESSION}\nSELECT * FROM measurements"

EXPRESSION_REJECTS = f"""WITH {_EXPRESSION}
SELECT sample_file, gene_key, normalized_count, delivered_at, reason FROM expr_checked WHERE reason IS NOT NULL"""

BUILD_FACT_TABLE = f"WITH {_FACTS}\nSELECT * FROM facts"

DUPLICATE_MEASUREMENTS = f"""WITH {_EXPRESSION}
SELECT sample_file, feature_id, count(*) AS n, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM measurements GROUP BY sample_file, feature_id HAVING count(*) >= 2"""

FILE_DELIVERY_SUMMARY = """
SELECT e.sample_file, count(*) AS rows, count(DISTINCT e.gene_key) AS gene_keys,
       min(e.delivered_at) AS first_delivered, max(e.delivered_at) AS last_delivered,
       count(*) FILTER (WHERE e.normalized_count IS NULL) AS null_counts,
       e.sample_file IN (SELECT sample_file FROM sample_files) AS listed
FROM expression_counts e GROUP BY e.sample_file"""

UNLINKED_RECORDS = f"""WITH {_CODED},
mapped AS (
  SELECT sample_file, CASE WHEN length(sample_barcode) >= 12 THEN substr(sample_barcode, 1, 12) END AS patient
  FROM sample_files
)
SELECT DISTINCT 'patient_without_file' AS kind, patient_barcode AS id FROM clinical
WHERE patient_barcode NOT IN (SELECT patient FROM mapped WHERE patient IS NOT NULL)
UNION
SELECT DISTINCT 'file_without_patient', sample_file FROM mapped
WHERE patient IS NULL OR patient NOT IN (SELECT patient_barcode FROM clinical)
UNION
SELECT DISTINCT 'file_without_map', sample_file FROM expression_counts
WHERE sample_file NOT IN (SELECT sample_file FROM sample_files)
UNION
SELECT DISTINCT 'file_without_expression', sample_file FROM sample_files
WHERE sample_file NOT IN (SELECT sample_file FROM expression_counts)"""

GROUPED_MOMENTS = f"""WITH {_FACTS}
SELECT feature_id, count(*) AS n, sum(value) AS sx, sum(label) AS sy, sum(value * label) AS sxy,
       sum(value * value) AS sxx, sum(label * label) AS syy
FROM facts GROUP BY feature_id"""

LABEL_CORRELATION = f"WITH {_CORRELATION}\nSELECT * FROM correlation"

SCREEN_FEATURES = f"WITH {_SELECTED}\nSELECT * FROM selected"

FEATURE_POSITIONS = f"""WITH {_SELECTED}
SELECT feature_id, CAST(row_number() OVER (ORDER BY feature_id) - 1 AS INTEGER) AS position,
       CAST(row_number() OVER (ORDER BY feature_id) + 4 AS INTEGER) AS slot
FROM selected"""

SIGN_GROUPS = f"""WITH {_SELECTED}
SELECT feature_id, r, CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS network FROM selected WHERE r <> 0"""

BUILD_FEATURE_VECTORS = f"WITH {_VECTORS}\nSELECT * FROM vectors"

UNSTAGED_VECTORS = f"""WITH {_SELECTED},
unstaged AS (
  SELECT m.sample_file, c.patient_barcode, e.feature_id, e.value, c.c_gender, c.c_tumor_size, c.c_smoking, c.c_age, c.c_tumor_age,
         row_number() OVER (PARTITION BY e.sample_file, e.feature_id
                            ORDER BY e.value, c.c_gender, c.c_tumor_size, c.c_smoking, c.c_age, c.c_tumor_age) AS rn
  FROM checked c JOIN sample_files m ON length(m.sample_barcode) >= 12 AND substr(m.sample_barcode, 1, 12) = c.patient_barcode
  JOIN measurements e ON e.sample_file = m.sample_file
  WHERE c.reason = 'n_stage' AND c.c_tumor_size IS NOT NULL AND c.patient_barcode NOT IN (SELECT patient_barcode FROM clinical)
)
SELECT sample_file, patient_barcode,
       list_concat([c_gender, c_age, c_smoking, c_tumor_size, c_tumor_age], list(value ORDER BY feature_id)) AS features
FROM unstaged WHERE rn = 1 AND feature_id IN (SELECT feature_id FROM selected)
GROUP BY sample_file, patient_barcode, c_gender, c_age, c_smoking, c_tumor_size, c_tumor_age
HAVING count(*) = (SELECT k FROM k)"""

INCOMPLETE_SAMPLES = f"""WITH {_SELECTED},
present AS (
  SELECT f.sample_file, count(s.feature_id) AS present
  FROM facts f LEFT JOIN selected s ON f.feature_id = s.feature_id GROUP BY f.sample_file
)
SELECT sample_file, CAST((SELECT k FROM k) - present AS INTEGER) AS missing, CAST(present AS INTEGER) AS present
FROM present WHERE present < (SELECT k FROM k)"""

INDEX_ROWS = f"WITH {_INDEXED}\nSELECT sample_file, row_index, n FROM indexed"

SPLIT_BOUNDARIES = f"""WITH {_VECTORS}
SELECT f AS fraction, (SELECT count(*) FROM vectors) AS n,
       CAST(floor((SELECT count(*) FROM vectors) * f) AS BIGINT) AS cut
FROM (SELECT CAST(unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS DOUBLE) AS f)"""

HOLDOUT_SPLIT = f"WITH {_INDEXED}\nSELECT sample_file, row_index, split FROM holdout"

KFOLD_SPLIT = f"WITH {_INDEXED}\nSELECT sample_file, row_index, fold FROM folds"

KFOLD_CLASS_BALANCE = f"""WITH {_INDEXED}
SELECT f.fold, count(x.sample_file) AS n, CAST(coalesce(sum(CASE WHEN x.label = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS positives,
       CASE WHEN count(x.sample_file) > 0 THEN sum(CASE WHEN x.label = 1 THEN 1 ELSE 0 END) / count(x.sample_file) END AS pos_rate
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS fold) f LEFT JOIN folds x ON x.fold = f.fold
GROUP BY f.fold"""

COHORT_CLASS_BALANCE = f"""WITH {_INDEXED},
parts AS (SELECT 'all' AS part, label FROM holdout UNION ALL SELECT split, label FROM holdout)
SELECT p.part, count(x.label) AS n, CAST(coalesce(sum(CASE WHEN x.label = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS positives,
       CASE WHEN count(x.label) > 0 THEN sum(CASE WHEN x.label = 1 THEN 1 ELSE 0 END) / count(x.label) END AS pos_rate,
       CASE WHEN count(x.label) > 0 THEN 1 - sum(CASE WHEN x.label = 1 THEN 1 ELSE 0 END) / count(x.label) END AS neg_rate
FROM (SELECT unnest(['all', 'train', 'test']) AS part) p LEFT JOIN parts x ON x.part = p.part
GROUP BY p.part"""

SCALER_STATISTICS = f"""WITH {_INDEXED},
slots AS (
  SELECT unnest(features) AS x, unnest(range(len(features))) AS slot FROM holdout WHERE split = 'train'
)
SELECT CAST(slot AS INTEGER) AS slot, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 0.0 ELSE stddev_pop(x) END AS sd,
       CASE WHEN min(x) = max(x) OR stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM slots GROUP BY slot"""

PAIRWISE_CORRELATION = f"WITH {_PAIRS}\nSELECT src, dst, r FROM pairs"

EXPORT_GENE_NETWORKS = f"WITH {_PAIRS}\nSELECT * FROM networks"

NETWORK_COUNTS = f"""WITH {_PAIRS}
SELECT w.network, count(*) FILTER (WHERE x.element = 'node') AS nodes, count(*) FILTER (WHERE x.element = 'edge') AS edges
FROM (SELECT unnest(['positive', 'negative']) AS network) w LEFT JOIN networks x ON x.network = w.network
GROUP BY w.network"""

PAIRWISE_CORRELATION_ALL_FEATURES = f"""WITH {_FACTS}
SELECT a.feature_id AS src, b.feature_id AS dst, count(*) AS n,
       greatest(-1.0, least(1.0, covar_pop(a.value, b.value) / (stddev_pop(a.value) * stddev_pop(b.value)))) AS r
FROM facts a JOIN facts b ON a.sample_file = b.sample_file AND a.feature_id < b.feature_id
GROUP BY a.feature_id, b.feature_id
HAVING count(*) >= 2 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)"""

EVALUATE_PREDICTION_FILES = _auc("")

FOLD_AUC = _auc("fold,")

ROC_CURVE = f"""WITH {_RANKED_SCORES.format(extra="")}
SELECT model, regularization, run, score AS threshold,
       (n_total - neg_below) / n_total AS fpr, (p_total - pos_below) / p_total AS tpr
FROM ranked WHERE p_total > 0 AND n_total > 0"""

CLASS_BALANCE = """
SELECT model, regularization, run, count(*) AS n, CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(*) AS pos_rate,
       1 - sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(*) AS neg_rate
FROM fold_scores GROUP BY model, regularization, run"""

FOLD_CLASS_BALANCE = """
SELECT model, regularization, run, fold, count(*) AS n,
       CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(*) AS pos_rate
FROM fold_scores GROUP BY model, regularization, run, fold"""

RUN_AUC_SUMMARY = f"""WITH runs AS ({EVALUATE_PREDICTION_FILES})
SELECT model, regularization, count(auc) AS n, avg(auc) AS mean,
       CASE WHEN count(auc) >= 2 THEN stddev_samp(auc) END AS sd,
       CASE WHEN count(auc) >= 2 THEN avg(auc) - 1.959963984540054 * stddev_samp(auc) / sqrt(count(auc)) END AS lo,
       CASE WHEN count(auc) >= 2 THEN avg(auc) + 1.959963984540054 * stddev_samp(auc) / sqrt(count(auc)) END AS hi
FROM runs GROUP BY model, regularization"""

NETWORK_DEGREE = f"""WITH {_PAIRS},
ends AS (
  SELECT network, node1 AS feature_id, weight FROM networks WHERE element = 'edge'
  UNION ALL SELECT network, node2, weight FROM networks WHERE element = 'edge'
)
SELECT n.network, n.node1 AS feature_id, count(e.weight) AS degree, coalesce(sum(abs(e.weight)), 0.0) AS strength
FROM networks n LEFT JOIN ends e ON e.network = n.network AND e.feature_id = n.node1
WHERE n.element = 'node'
GROUP BY n.network, n.node1"""

FOLD_SELECTED_SCREENING = f"""WITH {_FACTS},
files AS (SELECT DISTINCT sample_file FROM facts),
numbered AS (
  SELECT sample_file, row_number() OVER (ORDER BY md5('' || sample_file), sample_file) AS row_index, count(*) OVER () AS n
  FROM files
),
file_folds AS (
  SELECT sample_file, 1 + CAST((n * 1) // 5 < row_index AS INTEGER) + CAST((n * 2) // 5 < row_index AS INTEGER)
         + CAST((n * 3) // 5 < row_index AS INTEGER) + CAST((n * 4) // 5 < row_index AS INTEGER) AS fold
  FROM numbered
),
held AS (SELECT unnest([1, 2, 3, 4, 5]) AS fold),
fold_correlation AS (
  SELECT h.fold, f.feature_id,
         greatest(-1.0, least(1.0, covar_pop(f.value, f.label) / (stddev_pop(f.value) * stddev_pop(f.label)))) AS r
  FROM held h JOIN file_folds ff ON ff.fold <> h.fold JOIN facts f ON f.sample_file = ff.sample_file
  GROUP BY h.fold, f.feature_id
  HAVING min(f.value) < max(f.value) AND min(f.label) < max(f.label)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY fold ORDER BY abs(r) DESC, feature_id) AS rk FROM fold_correlation)
SELECT CAST(fold AS INTEGER) AS fold, feature_id, r FROM ranked WHERE rk <= 100"""

GENE_MODULES = f"""WITH RECURSIVE pairs AS ({PAIRWISE_CORRELATION_ALL_FEATURES}),
links AS (
  SELECT src AS a, dst AS b FROM pairs WHERE abs(r) > 0.5
  UNION ALL SELECT dst, src FROM pairs WHERE abs(r) > 0.5
),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
modules AS (SELECT a AS feature_id, min(b) AS module FROM reached GROUP BY a)
SELECT feature_id, module, count(*) OVER (PARTITION BY module) AS size FROM modules"""

COMPARE_MODELS = """WITH scored AS (
  SELECT run, sample_file, model, regularization, min(label) AS label, min(score) AS score
  FROM fold_scores WHERE score IS NOT NULL
  GROUP BY run, sample_file, model, regularization HAVING count(*) = 1
),
pairs AS (
  SELECT a.run, a.sample_file, a.model AS model_a, a.regularization AS regularization_a, b.model AS model_b,
         b.regularization AS regularization_b, a.label = 1 AS positive, a.score AS score_a, b.score AS score_b,
         concat_ws('|', a.run, a.model, coalesce(CAST(a.regularization AS VARCHAR), '-'), b.model,
                   coalesce(CAST(b.regularization AS VARCHAR), '-')) AS pair
  FROM scored a JOIN scored b ON a.run = b.run AND a.sample_file = b.sample_file AND a.label = b.label
   AND (a.model < b.model OR (a.model = b.model AND b.regularization IS NOT NULL
        AND (a.regularization IS NULL OR a.regularization < b.regularization)))
),
shares AS (
  SELECT x.*,
         avg(CASE WHEN y.pair IS NULL THEN NULL WHEN x.score_a = y.score_a THEN 0.5
                  WHEN (x.score_a > y.score_a) = x.positive THEN 1.0 ELSE 0.0 END) AS share_a,
         avg(CASE WHEN y.pair IS NULL THEN NULL WHEN x.score_b = y.score_b THEN 0.5
                  WHEN (x.score_b > y.score_b) = x.positive THEN 1.0 ELSE 0.0 END) AS share_b
  FROM pairs x LEFT JOIN pairs y ON x.pair = y.pair AND x.positive <> y.positive
  GROUP BY ALL
),
summed AS (
  SELECT run, model_a, regularization_a, model_b, regularization_b, count(*) AS n,
         avg(share_a) FILTER (positive) AS auc_a, avg(share_b) FILTER (positive) AS auc_b,
         1.959963984540054 * sqrt(var_samp(share_a - share_b) FILTER (positive) / count(*) FILTER (positive)
              + var_samp(share_a - share_b) FILTER (NOT positive) / count(*) FILTER (NOT positive)) AS half
  FROM shares GROUP BY run, model_a, regularization_a, model_b, regularization_b
)
SELECT run, model_a, regularization_a, model_b, regularization_b, n, auc_a, auc_b, auc_a - auc_b AS difference,
       auc_a - auc_b - half AS lo, auc_a - auc_b + half AS hi
FROM summed"""
