"""SQL for the combined territory datasets, over the view landed_territory_lines."""

from airstar.plans.landed import _SPLIT_SQL

_COLUMNS = ("TERRITORIO_CODE", "AEROPUERTO_ESCALA_CODE", "MOVIMIENTO_AERONAVE_CODE", "SERVICIO_AEREO_CODE",
            "TIME_PERIOD_CODE", "MEDIDAS_CODE", "OBS_VALUE")
_KEY = ", ".join(_COLUMNS[:5])

TERRITORY_DATASETS_COMBINE_SQL = f"""
WITH h AS (SELECT file_id, {_SPLIT_SQL.format(t="ltrim(line, chr(65279))")} AS names
           FROM landed_territory_lines WHERE line_no = 0),
d AS (SELECT l.*, names, {_SPLIT_SQL.format(t="l.line")} AS fields
      FROM landed_territory_lines l JOIN h USING (file_id) WHERE line_no <> 0 AND line <> ''),
p AS (SELECT dataset_id, fetched_at, file_id, line_no,
             {", ".join(f"fields[list_position(names, '{c}')] AS {c}" for c in _COLUMNS)}
      FROM d WHERE len(fields) = len(names)),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id, {_KEY}, MEDIDAS_CODE
                                   ORDER BY fetched_at DESC, file_id DESC, line_no DESC) AS rank
      FROM p WHERE regexp_full_match(coalesce(OBS_VALUE, ''), '(-?[0-9]+)?')),
w AS (SELECT *, dataset_id || ' ' || MEDIDAS_CODE AS kind, TRY_CAST(OBS_VALUE AS BIGINT) AS v FROM r
      WHERE rank = 1 AND regexp_full_match(TIME_PERIOD_CODE, '[0-9]{{4}}-M[0-9]{{2}}'))
SELECT {_KEY}, max(v) FILTER (kind = 'AT000013 PASAJEROS') AS Passengers,
       max(v) FILTER (kind = 'AT000014 MERCANCIAS') AS Goods, max(v) FILTER (kind = 'AT000014 CORREOS') AS Mail,
       max(v) FILTER (kind = 'AT000015 OPERACIONES') AS Operations
FROM w WHERE kind IN ('AT000013 PASAJEROS', 'AT000014 MERCANCIAS', 'AT000014 CORREOS', 'AT000015 OPERACIONES')
GROUP BY ALL
"""
