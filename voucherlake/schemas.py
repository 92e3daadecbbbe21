"""Declared schemas of the raw inputs and of the tables the jobs write.

Reading with an explicit schema keeps the scan independent of whatever the
writer inferred and lets Parquet prune columns before decoding.
"""

from pyspark.sql import types as T

# Probe records as delivered in files. Every field but the id and the time is
# text, exactly as the probe writes it.
DPI_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("msisdn", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("new_category", T.StringType()),
    T.StructField("province_name", T.StringType()),
    T.StructField("province_id", T.StringType()),
])

# The seven text fields carried by a probe message.
EVENT_FIELDS = ["msisdn", "latitude", "longitude", "domain",
                "new_category", "province_name", "province_id"]

# Raw topic messages: position on the topic plus a JSON payload.
DPI_MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# CRM deliveries.
SUBSCRIBERS = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("load_id", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
])

# Domain-to-category catalogue deliveries.
DOMAIN_CATALOG = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("load_id", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
])

# Store campaigns. A lower store_id is an earlier campaign with priority.
CAMPAIGNS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("target_domains", T.StringType()),
    T.StructField("target_category", T.StringType()),
    T.StructField("target_radius", T.DoubleType()),
    T.StructField("min_age", T.IntegerType()),
    T.StructField("max_age", T.IntegerType()),
    T.StructField("target_gender", T.StringType()),
])

# Store-to-domain targeting pairs.
CAMPAIGN_DOMAINS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("domain", T.StringType()),
])

# Granted vouchers.
VOUCHER_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("msisdn", T.StringType()),
    T.StructField("province_name", T.StringType()),
    T.StructField("province_id", T.StringType()),
    T.StructField("new_category", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("type_ad", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

INPUT_SCHEMAS = {
    "dpi_events": DPI_EVENTS,
    "dpi_messages": DPI_MESSAGES,
    "subscribers": SUBSCRIBERS,
    "domain_catalog": DOMAIN_CATALOG,
    "campaigns": CAMPAIGNS,
    "campaign_domains": CAMPAIGN_DOMAINS,
    "voucher_log": VOUCHER_LOG,
}

# Columns of a granted voucher as the batch targeting job returns it.
VOUCHER_COLUMNS = ["event_id", "msisdn", "province_name", "province_id",
                   "new_category", "domain", "store_id", "store_name",
                   "gender", "age", "type_ad"]

# Gold ranking table: one row per (category, domain) leader.
GOLD_COLUMNS = ["new_category", "domain", "access_count", "rank"]

# Declared widths of the loaded dimension tables.
CRM_ADDRESS_CHARS = 255
DOMAIN_CHARS = 255
CATEGORY_CHARS = 100

# Genders the subscriber table accepts; anything else is stored as null.
VALID_GENDERS = ["Male", "Female"]

# Categories a campaign may target.
CAMPAIGN_CATEGORIES = ["Fashion", "Technology", "Sports", "Gaming", "News"]
