"""Declared schemas of the raw tables.

Reading with a declared schema avoids a schema-inference pass over the files and pins the column types the
jobs rely on. Timestamps carry no zone, so they are ``timestamp_ntz``.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, F = StringType(), DoubleType(), IntegerType(), LongType(), FloatType()
TS = TimestampNTZType()

PRODUCTS = _schema(("id", S), ("locale", S), ("title", S), ("price", D), ("brand", S), ("color", S),
                   ("size", S), ("model", S), ("material", S), ("author", S), ("desc", S))
SESSIONS = _schema(("session_id", L), ("prev_items", S), ("next_item", S), ("locale", S))
AD_CLICKS = _schema(("clickTime", TS), ("label", I), ("conversionTime", TS), ("creativeID", L), ("userID", L),
                    ("positionID", I), ("adID", L), ("appID", I), ("appCategory", I), ("advertiserID", L),
                    ("connectionType", I), ("hour", I), ("age", I))
WEATHER_MEASURES = ["precipitation", "wet_bulb", "dew_point", "vapour_pressure", "humidity", "sea_pressure",
                    "wind_speed", "wind_direction", "temperature"]
WEATHER = _schema(("station", I), ("region", S), ("year", I), ("month", I), ("day", S), ("hour", I),
                  *[(m, D) for m in WEATHER_MEASURES])
MOTOR_SENSORS = ["u_q", "coolant", "stator_winding", "u_d", "stator_tooth", "motor_speed", "i_d", "i_q",
                 "stator_yoke", "ambient", "torque"]
MOTOR = _schema(("session_id", L), ("rank", I), ("max", I), ("pm", D), *[(c, D) for c in MOTOR_SENSORS])
DAILY_DEMAND = _schema(("product_id", L), ("date", DateType()), ("is_sale_day", I), ("label", D))
TAXI_GPS = _schema(("CARNO", S), ("GPS_TIME", TS), ("LATITUDE", D), ("LONGITUDE", D), ("GPS_SPEED", D))
TAXI_ORDERS = _schema(("GETON_DATE", TS), ("GETON_LONGITUDE", F), ("GETON_LATITUDE", F),
                      ("GETOFF_LONGITUDE", F), ("GETOFF_LATITUDE", F), ("PASS_MILE", F), ("NOPASS_MILE", F),
                      ("WAITING_TIME", F))
METER_READINGS = _schema(("meter", L), ("data_time", TS), ("data_value", D))
METER_LINKS = _schema(("meter", L), ("c_logic_id", L), ("link_order", I))
LOGIC_NODES = _schema(("c_logic_id", L), ("parent_id", L), ("node_name", S), ("base_value", D))
HOLIDAYS = _schema(("day", DateType()), ("is_off", I), ("note", S))
EMBEDDINGS = StructType([StructField("vec_id", L), StructField("embedding", ArrayType(F)),
                         StructField("label", I)])
LINEITEM = _schema(("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
                   ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
                   ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS))

SCHEMAS = {
    "products": PRODUCTS, "sessions": SESSIONS, "ad_clicks": AD_CLICKS, "weather": WEATHER, "motor": MOTOR,
    "daily_demand": DAILY_DEMAND, "taxi_gps": TAXI_GPS, "taxi_orders": TAXI_ORDERS,
    "meter_readings": METER_READINGS, "meter_links": METER_LINKS, "logic_nodes": LOGIC_NODES,
    "holidays": HOLIDAYS, "embeddings": EMBEDDINGS, "lineitem": LINEITEM,
}

__all__ = ["SCHEMAS", "WEATHER_MEASURES", "MOTOR_SENSORS", "BooleanType"]
