"""Members and column names of the published cubes, plus SQL spellings of the code rules."""

from __future__ import annotations

VALUE = "OBS_VALUE"
BASE = "AEROPUERTO_BASE_CODE"
STOPOVER = "AEROPUERTO_ESCALA_CODE"
TERRITORY = "TERRITORIO_CODE"
MOVEMENT = "MOVIMIENTO_AERONAVE_CODE"
SERVICE = "SERVICIO_AEREO_CODE"
PERIOD = "TIME_PERIOD_CODE"
MEASURE = "MEDIDAS_CODE"

# Air-service codes: the commercial total and its three parts.
SERVICE_TOTAL = "COMERCIAL"
SERVICE_PARTS = {"regular": "REGULAR", "no_regular": "NO_REGULAR", "otros": "OTROS_COMERCIALES"}

# Movement codes: the total and its two parts.
MOVEMENT_TOTAL = "TOTAL"
MOVEMENT_PARTS = {"arrivals": "LLEGADA", "departures": "SALIDA"}

# Measure codes and the fact columns that carry them.
MEASURE_COLUMNS = {"Passengers": "PASAJEROS", "Goods": "MERCANCIAS",
                   "Mail": "CORREOS", "Operations": "OPERACIONES"}
PASSENGERS = "PASAJEROS"
OPERATIONS = "OPERACIONES"

# Stopover codes of the territory cube's hierarchy: Total = Spain + abroad and
# Spain = archipelago + rest of Spain.
TERRITORY_STOPOVERS = {"total": "_T", "spain": "ES", "archipelago": "ES70",
                       "mainland": "ES_XES70", "abroad": "FOREIGN"}
ARCHIPELAGO = "ES70"

AIRPORT_OBSERVATION_KEY = (BASE, STOPOVER, SERVICE, PERIOD, MEASURE)
TERRITORY_OBSERVATION_KEY = (TERRITORY, STOPOVER, MOVEMENT, SERVICE, PERIOD, MEASURE)


def airport_level_sql(col: str) -> str:
    """DuckDB spelling of the airport-level code test."""
    return (f"({col} IS NOT NULL AND {col} NOT IN ('ES_XES70', 'ES70', 'FOREIGN') "
            f"AND NOT ends_with({col}, '_O') AND NOT regexp_full_match({col}, '[A-Z]{{2}}') "
            f"AND NOT regexp_full_match({col}, 'ES[0-9]{{2}}') "
            f"AND NOT regexp_full_match({col}, 'ES70[0-9]'))")


def monthly_sql(col: str) -> str:
    return f"regexp_full_match({col}, '[0-9]{{4}}-M[0-9]{{2}}')"
