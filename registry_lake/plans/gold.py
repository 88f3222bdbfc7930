"""Gold jobs: each reads the registry tables of a folder and returns one gold table.

Every job takes ``(spark, tables_dir)`` plus optional parameters; ``period`` defaults to the
newest snapshot. The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables, for checking the jobs against an independent engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.operators import gold
from registry_lake.operators.geography import geography_dimension, with_geography
from registry_lake.operators.snapshots import latest_per_key
from registry_lake.plans.snapshot import Snapshot
from registry_lake.registry import MUNICIPALITY, PERIOD, REGION, SERVICE, STATE_LETTERS, UNIT, UNKNOWN
from registry_lake.sources.tables import Tables

# Shared SQL: the newest period, current establishments placed in state and region, offers.
CURRENT_SNAPSHOT_SQL = """
WITH p AS (SELECT max(period) AS p FROM tb_estabelecimento),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT e.*, row_number() OVER (PARTITION BY CO_UNIDADE ORDER BY file_modified_at DESC) AS rn
    FROM tb_estabelecimento e WHERE period = (SELECT p FROM p)) WHERE rn = 1),
geo AS (
  SELECT m.CO_MUNICIPIO, m.NO_MUNICIPIO, m.CO_SIGLA_ESTADO, s.NO_REGIAO
  FROM tb_municipio m LEFT JOIN tb_estado s ON s.CO_SIGLA_ESTADO = m.CO_SIGLA_ESTADO),
est AS (
  SELECT c.*, coalesce(g.CO_SIGLA_ESTADO, 'UNKNOWN') AS state,
         coalesce(g.NO_REGIAO, 'UNKNOWN') AS region, g.CO_MUNICIPIO IS NOT NULL AS matched,
         g.NO_MUNICIPIO
  FROM cur c LEFT JOIN geo g ON g.CO_MUNICIPIO = c.CO_MUNICIPIO_GESTOR),
offers AS (
  SELECT DISTINCT CO_UNIDADE, CO_SERVICO FROM rl_estab_serv_class
  WHERE period = (SELECT p FROM p)),
beds AS (
  SELECT CO_UNIDADE, CO_LEITO, CO_TIPO_LEITO,
    CASE WHEN regexp_full_match(trim(QT_EXIST), '[+-]?[0-9]+')
              AND TRY_CAST(trim(QT_EXIST) AS BIGINT) >= 0 THEN TRY_CAST(trim(QT_EXIST) AS BIGINT) END AS exist,
    CASE WHEN regexp_full_match(trim(QT_SUS), '[+-]?[0-9]+')
              AND TRY_CAST(trim(QT_SUS) AS BIGINT) >= 0 THEN TRY_CAST(trim(QT_SUS) AS BIGINT) END AS sus
  FROM (
    SELECT b.*, row_number() OVER (PARTITION BY CO_UNIDADE, CO_LEITO ORDER BY file_modified_at DESC) AS rn
    FROM rl_estab_complementar b WHERE period = (SELECT p FROM p)) WHERE rn = 1)
"""


def service_distribution(spark: SparkSession, tables_dir: str, period: str | None = None
                         ) -> DataFrame:
    """Establishments offering each specialised service in each macro-region (the flagship)."""
    s = Snapshot(spark, tables_dir, period)
    return gold.service_distribution(s.located(), s.offers)


SERVICE_DISTRIBUTION_SQL = CURRENT_SNAPSHOT_SQL + """
SELECT region, o.CO_SERVICO AS service_code, count(*) AS n_establishments
FROM est JOIN offers o USING (CO_UNIDADE) GROUP BY ALL
"""


def geo_rollup(spark: SparkSession, tables_dir: str, period: str | None = None) -> DataFrame:
    """Current establishments per municipality, state and region, with subtotals and total."""
    s = Snapshot(spark, tables_dir, period)
    est = s.located(keep=("matched",)).withColumn(
        "municipality",
        F.when(F.col("matched"), F.col("CO_MUNICIPIO_GESTOR")).otherwise(F.lit(UNKNOWN)),
    )
    return gold.geo_rollup(est)


ESTABLISHMENTS_ROLLUP_SQL = CURRENT_SNAPSHOT_SQL + """
SELECT CAST(grouping(region, state, municipality) AS INTEGER) AS gid, region, state, municipality,
       count(*) AS n_establishments
FROM (SELECT region, state, CASE WHEN matched THEN CO_MUNICIPIO_GESTOR ELSE 'UNKNOWN' END AS municipality FROM est)
GROUP BY ROLLUP (region, state, municipality)
"""
GEO_ROLLUP_SQL = f"""
SELECT CAST(bit_count(gid) AS INTEGER) AS level, region, state, municipality, n_establishments
FROM ({ESTABLISHMENTS_ROLLUP_SQL})
"""


def summary_stats(spark: SparkSession, tables_dir: str, period: str | None = None) -> DataFrame:
    """Distribution of establishments per municipality, described per state."""
    s = Snapshot(spark, tables_dir, period)
    per_municipality = s.establishments.groupBy(F.col("CO_MUNICIPIO_GESTOR").alias(MUNICIPALITY)).agg(
        F.count(F.lit(1)).alias("x")
    )
    counts = (
        s.tables.tb_municipio.select(MUNICIPALITY, STATE_LETTERS)
        .join(per_municipality, MUNICIPALITY, "left")
        .select(
            F.coalesce(STATE_LETTERS, F.lit(UNKNOWN)).alias("state"),
            F.coalesce("x", F.lit(0)).alias("x"),
        )
    )
    return gold.summary_stats(counts, "state", "x")


SUMMARY_STATS_SQL = CURRENT_SNAPSHOT_SQL + """,
x AS (
  SELECT coalesce(m.CO_SIGLA_ESTADO, 'UNKNOWN') AS state, CAST(count(c.CO_UNIDADE) AS BIGINT) AS x
  FROM tb_municipio m LEFT JOIN cur c ON c.CO_MUNICIPIO_GESTOR = m.CO_MUNICIPIO
  GROUP BY m.CO_MUNICIPIO, m.CO_SIGLA_ESTADO)
SELECT state, count(*) AS n_municipalities, CAST(sum(x) AS DOUBLE) / count(*) AS mean,
       CASE WHEN count(*) > 1 THEN sqrt(CAST(count(*) * sum(x * x) - sum(x) * sum(x) AS DOUBLE)
                                        / CAST(count(*) * (count(*) - 1) AS DOUBLE)) END AS stddev,
       CAST(min(x) AS DOUBLE) AS min, quantile_cont(CAST(x AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(x AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(x AS DOUBLE), 0.75) AS p75, CAST(max(x) AS DOUBLE) AS max
FROM x GROUP BY state
"""


def type_distribution(spark: SparkSession, tables_dir: str, period: str | None = None
                      ) -> DataFrame:
    """Count and share of current establishments per unit type."""
    s = Snapshot(spark, tables_dir, period)
    return gold.type_distribution(s.establishments, s.tables.tb_tipo_unidade)


TYPE_DISTRIBUTION_SQL = CURRENT_SNAPSHOT_SQL + """
SELECT c.CO_TIPO_UNIDADE, t.DS_TIPO_UNIDADE, count(*) AS n_establishments,
       count(*) / sum(count(*)) OVER () AS share
FROM cur c LEFT JOIN tb_tipo_unidade t ON t.CO_TIPO_UNIDADE = c.CO_TIPO_UNIDADE
GROUP BY c.CO_TIPO_UNIDADE, t.DS_TIPO_UNIDADE
"""


def services_per_type(spark: SparkSession, tables_dir: str, period: str | None = None
                      ) -> DataFrame:
    """Total, mean and maximum services per establishment by unit type, zero-service units included."""
    s = Snapshot(spark, tables_dir, period)
    return gold.services_per_type(s.establishments, s.offers)


SERVICES_PER_TYPE_SQL = CURRENT_SNAPSHOT_SQL + """,
k AS (SELECT CO_UNIDADE, count(*) AS k FROM offers GROUP BY 1)
SELECT CO_TIPO_UNIDADE, count(*) AS n_establishments,
       CAST(sum(coalesce(k, 0)) AS BIGINT) AS total_offers,
       sum(coalesce(k, 0)) / count(*) AS mean_offers, CAST(max(coalesce(k, 0)) AS BIGINT) AS max_offers
FROM cur LEFT JOIN k USING (CO_UNIDADE) GROUP BY CO_TIPO_UNIDADE
"""


def geo_grid_density(spark: SparkSession, tables_dir: str, period: str | None = None,
                     cell_degrees: float = 0.5) -> DataFrame:
    """Current establishments per latitude/longitude cell: the table behind a heat map."""
    s = Snapshot(spark, tables_dir, period)
    return gold.geo_grid_density(s.establishments, cell_degrees)


GEO_GRID_DENSITY_SQL = CURRENT_SNAPSHOT_SQL + """,
pts AS (
  SELECT CASE WHEN regexp_full_match(trim(NU_LATITUDE, ' '), '-?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trim(NU_LATITUDE, ' ') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(NU_LONGITUDE, ' '), '-?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trim(NU_LONGITUDE, ' ') AS DOUBLE) END AS lon
  FROM cur)
SELECT CAST(floor(lat / 0.5) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.5) AS BIGINT) AS cell_lon,
       count(*) AS n_establishments
FROM pts WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2
"""


def region_concentration(spark: SparkSession, tables_dir: str, period: str | None = None
                         ) -> DataFrame:
    """Share, rank and high/medium/low label of each state's establishments."""
    s = Snapshot(spark, tables_dir, period)
    return gold.region_concentration(s.located(), "state")


REGION_CONCENTRATION_SQL = CURRENT_SNAPSHOT_SQL + """,
n AS (SELECT state, count(*) AS n_establishments FROM est GROUP BY state)
SELECT state, n_establishments, n_establishments / sum(n_establishments) OVER () AS share,
       CAST(dense_rank() OVER (ORDER BY n_establishments DESC) AS INTEGER) AS rank,
       CASE ntile(4) OVER (ORDER BY n_establishments DESC, state ASC)
            WHEN 1 THEN 'high' WHEN 4 THEN 'low' ELSE 'medium' END AS label
FROM n
"""


def service_category_mix(spark: SparkSession, tables_dir: str, period: str | None = None
                         ) -> DataFrame:
    """Offers per service category in each region and each category's share of the region."""
    s = Snapshot(spark, tables_dir, period)
    return gold.service_category_mix(s.located(), s.offers, s.tables.tb_servico_especializado)


SERVICE_CATEGORY_MIX_SQL = CURRENT_SNAPSHOT_SQL + """
SELECT region, coalesce(sv.DS_CATEGORIA, 'UNKNOWN') AS category, count(*) AS n_offers,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_in_region
FROM offers o JOIN est USING (CO_UNIDADE)
LEFT JOIN tb_servico_especializado sv ON sv.CO_SERVICO = o.CO_SERVICO
GROUP BY 1, 2
"""


def coverage_gaps(spark: SparkSession, tables_dir: str, period: str | None = None,
                  minimum: int = 1) -> DataFrame:
    """(state, service) pairs with fewer than ``minimum`` providers, including none at all."""
    s = Snapshot(spark, tables_dir, period)
    return gold.coverage_gaps(s.located(), s.offers, s.tables.tb_servico_especializado,
                              s.tables.tb_estado, minimum)


PROVIDERS_SQL = """,
providers AS (
  SELECT state, o.CO_SERVICO AS service_code, count(*) AS n
  FROM offers o JOIN est USING (CO_UNIDADE) GROUP BY 1, 2)
"""
COVERAGE_GAPS_SQL = CURRENT_SNAPSHOT_SQL + PROVIDERS_SQL + """
SELECT s.CO_SIGLA_ESTADO AS state, sv.CO_SERVICO AS service_code,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n_providers
FROM (SELECT DISTINCT CO_SIGLA_ESTADO FROM tb_estado) s
CROSS JOIN (SELECT DISTINCT CO_SERVICO FROM tb_servico_especializado) sv
LEFT JOIN providers p ON p.state = s.CO_SIGLA_ESTADO AND p.service_code = sv.CO_SERVICO
WHERE coalesce(p.n, 0) < 1
"""


def expansion_candidates(spark: SparkSession, tables_dir: str, period: str | None = None,
                         k: int = 3) -> DataFrame:
    """Per service, the ``k`` states where the smallest share of establishments offer it."""
    s = Snapshot(spark, tables_dir, period)
    return gold.expansion_candidates(s.located(), s.offers, s.tables.tb_servico_especializado,
                                     s.tables.tb_estado, k)


EXPANSION_CANDIDATES_SQL = CURRENT_SNAPSHOT_SQL + PROVIDERS_SQL + """,
st AS (
  SELECT state, count(*) AS n_state FROM est
  WHERE state IN (SELECT CO_SIGLA_ESTADO FROM tb_estado) GROUP BY state),
pairs AS (
  SELECT sv.CO_SERVICO AS service_code, st.state, coalesce(p.n, 0) / st.n_state AS share
  FROM st CROSS JOIN (SELECT DISTINCT CO_SERVICO FROM tb_servico_especializado) sv
  LEFT JOIN providers p ON p.state = st.state AND p.service_code = sv.CO_SERVICO)
SELECT service_code, rank, state, share FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY service_code ORDER BY share, state) AS INTEGER) AS rank
  FROM pairs) WHERE rank <= 3
"""


def installed_capacity(spark: SparkSession, tables_dir: str, period: str | None = None
                       ) -> DataFrame:
    """Existing and public-system beds per macro-region and bed group."""
    s = Snapshot(spark, tables_dir, period)
    return gold.installed_capacity(gold.latest_beds(s.beds), s.located())


INSTALLED_CAPACITY_SQL = CURRENT_SNAPSHOT_SQL + """
SELECT coalesce(e.region, 'UNKNOWN') AS region, b.CO_TIPO_LEITO,
       count(DISTINCT b.CO_UNIDADE) AS n_establishments,
       CAST(coalesce(sum(b.exist), 0) AS BIGINT) AS beds_existing,
       CAST(coalesce(sum(b.sus), 0) AS BIGINT) AS beds_public
FROM beds b LEFT JOIN est e USING (CO_UNIDADE) GROUP BY 1, 2
"""


def public_bed_share(spark: SparkSession, tables_dir: str, period: str | None = None
                     ) -> DataFrame:
    """Existing and public-system beds per state, public share and inconsistent rows."""
    s = Snapshot(spark, tables_dir, period)
    return gold.public_bed_share(s.by_unit_prefix(gold.latest_beds(s.beds)))


PUBLIC_BED_SHARE_SQL = CURRENT_SNAPSHOT_SQL + """,
b AS (
  SELECT coalesce(g.CO_SIGLA_ESTADO, 'UNKNOWN') AS state, exist, sus
  FROM beds LEFT JOIN geo g ON g.CO_MUNICIPIO = substr(beds.CO_UNIDADE, 1, 6)),
agg AS (
  SELECT state, CAST(coalesce(sum(exist), 0) AS BIGINT) AS beds_existing,
         CAST(coalesce(sum(CASE WHEN exist IS NOT NULL AND sus IS NOT NULL THEN least(sus, exist) END), 0) AS BIGINT) AS beds_public,
         count(*) FILTER (WHERE exist IS NOT NULL AND sus IS NOT NULL AND sus > exist) AS n_inconsistent
  FROM b GROUP BY state)
SELECT state, beds_existing, beds_public,
       CASE WHEN beds_existing > 0 THEN beds_public / beds_existing END AS public_share, n_inconsistent
FROM agg
"""


def establishment_directory(spark: SparkSession, tables_dir: str, period: str | None = None,
                            states: Sequence[str] | None = None, region: str = "SUL"
                            ) -> DataFrame:
    """Establishments in chosen states (default: those of ``region``) with municipality and services."""
    s = Snapshot(spark, tables_dir, period)
    chosen = states if states is not None else s.tables.tb_estado.where(F.col(REGION) == region)
    return gold.establishment_directory(s.located(keep=("NO_MUNICIPIO",)), s.offers, chosen)


ESTABLISHMENT_DIRECTORY_SQL = CURRENT_SNAPSHOT_SQL + """,
sv AS (
  SELECT CO_UNIDADE, string_agg(CO_SERVICO, ',' ORDER BY CO_SERVICO) AS services
  FROM offers GROUP BY 1)
SELECT e.CO_UNIDADE, e.NO_FANTASIA, e.NO_MUNICIPIO, e.state, coalesce(sv.services, '') AS services
FROM est e LEFT JOIN sv USING (CO_UNIDADE)
WHERE e.state IN (SELECT CO_SIGLA_ESTADO FROM tb_estado WHERE NO_REGIAO = 'SUL')
"""


def snapshot_change(spark: SparkSession, tables_dir: str, before: str | None = None,
                    after: str | None = None) -> DataFrame:
    """Change in establishments per (region, service) between two snapshots.

    ``after`` defaults to the newest period and ``before`` to the one preceding it. Both months
    are read in one pass: the period filter (pushed into the scans) keeps the two months, current
    establishments and offers are taken per (unit, period), and one aggregation counts each
    (region, service) in either month.
    """
    tables = Tables(spark, tables_dir)
    periods = tables.tb_estabelecimento.select(PERIOD).distinct()
    after_col = F.lit(after) if after is not None else periods.select(F.max(PERIOD)).scalar()
    before_col = (
        F.lit(before) if before is not None
        else periods.where(F.col(PERIOD) < after_col).select(F.max(PERIOD)).scalar()
    )
    both_months = (F.col(PERIOD) == before_col) | (F.col(PERIOD) == after_col)
    est = latest_per_key(tables.tb_estabelecimento.where(both_months), [UNIT, PERIOD])
    geo = geography_dimension(tables.tb_municipio, tables.tb_estado)
    located = with_geography(est, geo).select(UNIT, PERIOD, "region")
    offers = tables.rl_estab_serv_class.where(both_months).select(UNIT, SERVICE, PERIOD).distinct()
    return (
        located.join(offers, [UNIT, PERIOD])
        .groupBy("region", F.col(SERVICE).alias("service_code"))
        .agg(
            F.count_if(F.col(PERIOD) == before_col).alias("n_before"),
            F.count_if(F.col(PERIOD) == after_col).alias("n_after"),
        )
        .withColumn("change", F.col("n_after") - F.col("n_before"))
    )


def _distribution_sql(period_expr: str) -> str:
    return f"""
  SELECT coalesce(g.NO_REGIAO, 'UNKNOWN') AS region, o.CO_SERVICO AS service_code, count(*) AS n
  FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT e.*, row_number() OVER (PARTITION BY CO_UNIDADE ORDER BY file_modified_at DESC) AS rn
          FROM tb_estabelecimento e WHERE period = {period_expr}) WHERE rn = 1) c
  JOIN (SELECT DISTINCT CO_UNIDADE, CO_SERVICO FROM rl_estab_serv_class WHERE period = {period_expr}) o
    USING (CO_UNIDADE)
  LEFT JOIN (SELECT m.CO_MUNICIPIO, s.NO_REGIAO FROM tb_municipio m
             LEFT JOIN tb_estado s ON s.CO_SIGLA_ESTADO = m.CO_SIGLA_ESTADO) g
    ON g.CO_MUNICIPIO = c.CO_MUNICIPIO_GESTOR
  GROUP BY 1, 2"""


_LAST = "(SELECT max(period) FROM tb_estabelecimento)"
_BEFORE_LAST = f"(SELECT max(period) FROM tb_estabelecimento WHERE period < {_LAST})"
SNAPSHOT_CHANGE_SQL = f"""
WITH a AS ({_distribution_sql(_BEFORE_LAST)}), b AS ({_distribution_sql(_LAST)})
SELECT coalesce(a.region, b.region) AS region, coalesce(a.service_code, b.service_code) AS service_code,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_before, CAST(coalesce(b.n, 0) AS BIGINT) AS n_after,
       CAST(coalesce(b.n, 0) - coalesce(a.n, 0) AS BIGINT) AS change
FROM a FULL OUTER JOIN b ON a.region = b.region AND a.service_code = b.service_code
"""


def agreement_mix(spark: SparkSession, tables_dir: str, period: str | None = None) -> DataFrame:
    """Establishments per care type and payer agreement in each region, with the public share."""
    s = Snapshot(spark, tables_dir, period)
    return gold.agreement_mix(s.located(), s.care)


AGREEMENT_MIX_SQL = CURRENT_SNAPSHOT_SQL + """,
care AS (SELECT * FROM rl_estab_atend_prest_conv WHERE period = (SELECT p FROM p)),
pub AS (
  SELECT region, count(*) FILTER (WHERE CO_UNIDADE IN (SELECT CO_UNIDADE FROM care WHERE CO_CONVENIO = '01'))
         / count(*) AS public_share
  FROM est GROUP BY region)
SELECT e.region, c.CO_CONVENIO, c.CO_ATENDIMENTO_PRESTADO, count(DISTINCT c.CO_UNIDADE) AS n_establishments,
       any_value(pub.public_share) AS public_share
FROM care c JOIN est e USING (CO_UNIDADE) JOIN pub ON pub.region = e.region
GROUP BY 1, 2, 3
"""


def coordinate_validity_audit(spark: SparkSession, tables_dir: str, period: str | None = None
                              ) -> DataFrame:
    """Current establishments per state by the condition of their own coordinates."""
    s = Snapshot(spark, tables_dir, period)
    return gold.coordinate_validity_audit(s.located())


COORDINATE_VALIDITY_AUDIT_SQL = CURRENT_SNAPSHOT_SQL + """,
ax AS (
  SELECT state, NU_LATITUDE AS la, NU_LONGITUDE AS lo,
    CASE WHEN regexp_full_match(trim(NU_LATITUDE, ' '), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(NU_LATITUDE, ' ') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(NU_LONGITUDE, ' '), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(NU_LONGITUDE, ' ') AS DOUBLE) END AS lon
  FROM est)
SELECT state,
  CASE WHEN la IS NULL OR lo IS NULL OR regexp_replace(la, '[ \\t\\xa0]', '', 'g') = ''
            OR regexp_replace(lo, '[ \\t\\xa0]', '', 'g') = '' THEN 'missing'
       WHEN lat IS NULL OR lon IS NULL THEN 'unparsable'
       WHEN NOT (lat BETWEEN -34 AND 6 AND lon BETWEEN -74 AND -34) THEN 'out_of_range'
       ELSE 'valid' END AS status,
  count(*) AS n_establishments
FROM ax GROUP BY 1, 2
"""


def date_format_profile(spark: SparkSession, tables_dir: str, period: str | None = None
                        ) -> DataFrame:
    """How the licence issue date is written across current establishments."""
    s = Snapshot(spark, tables_dir, period)
    return gold.date_format_profile(s.establishments, "DT_EXPEDICAO")


def establishment_profile(spark: SparkSession, tables_dir: str, period: str | None = None
                          ) -> DataFrame:
    """One wide row per current establishment: type, state, services, beds and agreements."""
    s = Snapshot(spark, tables_dir, period)
    return gold.establishment_profile(
        s.located(), s.offers, gold.latest_beds(s.beds), s.care, s.tables.tb_tipo_unidade
    )


ESTABLISHMENT_PROFILE_SQL = CURRENT_SNAPSHOT_SQL + """,
sv AS (SELECT CO_UNIDADE, list(CO_SERVICO ORDER BY CO_SERVICO) AS services FROM offers GROUP BY 1),
bd AS (SELECT CO_UNIDADE, sum(exist) AS beds FROM beds GROUP BY 1),
ag AS (
  SELECT CO_UNIDADE, list(DISTINCT CO_ATENDIMENTO_PRESTADO || ':' || CO_CONVENIO
                          ORDER BY CO_ATENDIMENTO_PRESTADO || ':' || CO_CONVENIO) AS agreements
  FROM rl_estab_atend_prest_conv WHERE period = (SELECT p FROM p) GROUP BY 1)
SELECT e.CO_UNIDADE, e.NO_RAZAO_SOCIAL, t.DS_TIPO_UNIDADE, e.state,
       coalesce(sv.services, []::VARCHAR[]) AS services, CAST(coalesce(bd.beds, 0) AS BIGINT) AS beds_existing,
       coalesce(ag.agreements, []::VARCHAR[]) AS agreements
FROM est e LEFT JOIN tb_tipo_unidade t ON t.CO_TIPO_UNIDADE = e.CO_TIPO_UNIDADE
LEFT JOIN sv USING (CO_UNIDADE) LEFT JOIN bd USING (CO_UNIDADE) LEFT JOIN ag USING (CO_UNIDADE)
"""



# Date shapes in SQL: each shape must match exactly and name a real day.
ISSUE_DATE_SQL = """
CASE
  WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN (CASE WHEN try_strptime({c}, '%d/%m/%Y') >= TIMESTAMP '0001-01-01' THEN try_strptime({c}, '%d/%m/%Y') END)
  WHEN regexp_full_match({c}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN (CASE WHEN try_strptime(substr({c}, 1, 3) || upper(substr({c}, 4, 1)) || lower(substr({c}, 5, 2)) || substr({c}, 7), '%d-%b-%Y %H:%M:%S') >= TIMESTAMP '0001-01-01' THEN try_strptime(substr({c}, 1, 3) || upper(substr({c}, 4, 1)) || lower(substr({c}, 5, 2)) || substr({c}, 7), '%d-%b-%Y %H:%M:%S') END)
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN (CASE WHEN try_strptime({c}, '%Y-%m-%d') >= TIMESTAMP '0001-01-01' THEN try_strptime({c}, '%Y-%m-%d') END)
  WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN (CASE WHEN try_strptime({c}, '%Y%m%d') >= TIMESTAMP '0001-01-01' THEN try_strptime({c}, '%Y%m%d') END)
END"""
DATE_SHAPE_SQL = """
CASE
  WHEN {c} IS NULL THEN 'null'
  WHEN regexp_replace({c}, '[ \\t\\xa0]', '', 'g') = '' THEN 'empty'
  WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND (CASE WHEN try_strptime({c}, '%d/%m/%Y') >= TIMESTAMP '0001-01-01' THEN try_strptime({c}, '%d/%m/%Y') END) IS NOT NULL THEN 'dd/MM/yyyy'
  WHEN regexp_full_match({c}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
   AND (CASE WHEN try_strptime(substr({c}, 1, 3) || upper(substr({c}, 4, 1)) || lower(substr({c}, 5, 2)) || substr({c}, 7), '%d-%b-%Y %H:%M:%S') >= TIMESTAMP '0001-01-01' THEN try_strptime(substr({c}, 1, 3) || upper(substr({c}, 4, 1)) || lower(substr({c}, 5, 2)) || substr({c}, 7), '%d-%b-%Y %H:%M:%S') END) IS NOT NULL
    THEN 'dd-MMM-yyyy HH:mm:ss'
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND (CASE WHEN try_strptime({c}, '%Y-%m-%d') >= TIMESTAMP '0001-01-01' THEN try_strptime({c}, '%Y-%m-%d') END) IS NOT NULL THEN 'yyyy-MM-dd'
  WHEN regexp_full_match({c}, '[0-9]{{8}}') AND (CASE WHEN try_strptime({c}, '%Y%m%d') >= TIMESTAMP '0001-01-01' THEN try_strptime({c}, '%Y%m%d') END) IS NOT NULL THEN 'yyyyMMdd'
  ELSE 'invalid'
END"""

DATE_FORMAT_PROFILE_SQL = CURRENT_SNAPSHOT_SQL + f"""
SELECT format, count(*) AS n_establishments, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {DATE_SHAPE_SQL.format(c="DT_EXPEDICAO")} AS format FROM cur) GROUP BY format
"""


def availability_matrix(spark: SparkSession, tables_dir: str, period: str | None = None
                        ) -> DataFrame:
    """Service-by-region table of establishments offering each service, zero-filled.

    One row per service code (every code of the service table and any other offered code), one
    column per macro-region of the state table plus ``UNKNOWN``, in alphabetical order.
    """
    s = Snapshot(spark, tables_dir, period)
    # The pivot columns come from the state lookup: one for each region there is.
    regions = sorted({r[0] for r in s.tables.tb_estado.select(REGION).distinct()
                      .collect() if r[0] is not None} | {UNKNOWN})
    counts = gold.service_distribution(s.located(), s.offers)
    codes = s.tables.tb_servico_especializado.select(F.col("CO_SERVICO").alias("service_code"))
    rows = codes.unionByName(counts.select("service_code")).distinct()
    matrix = counts.groupBy("service_code").pivot("region", regions).agg(
        F.sum("n_establishments"))
    return rows.join(matrix, "service_code", "left").select(
        "service_code",
        *[F.coalesce(F.col(f"`{r}`"), F.lit(0)).cast("bigint").alias(r) for r in regions],
    )


# The matrix in SQL for the country's five macro-regions (the regions of the state table).
MACRO_REGIONS = ("CENTRO-OESTE", "NORDESTE", "NORTE", "SUDESTE", "SUL")
AVAILABILITY_MATRIX_SQL = CURRENT_SNAPSHOT_SQL + """,
d AS (SELECT region, o.CO_SERVICO AS service_code, count(*) AS n
      FROM est JOIN offers o USING (CO_UNIDADE) GROUP BY ALL),
codes AS (SELECT CO_SERVICO AS service_code FROM tb_servico_especializado
          UNION SELECT service_code FROM d)
SELECT codes.service_code, """ + ", ".join(
    f"CAST(coalesce(sum(n) FILTER (WHERE region = '{r}'), 0) AS BIGINT) AS \"{r}\""
    for r in sorted(MACRO_REGIONS + ("UNKNOWN",))
) + """
FROM codes LEFT JOIN d USING (service_code) GROUP BY codes.service_code
"""
