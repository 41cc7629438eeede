"""Schemas of the back-office tables. Amounts are in minor currency units; timestamps have no time zone."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


BRAND_LIMITS = record(
    open_amount=LONG,
    max_amount=LONG,
    max_days=INT,
    limit1=LONG,
    limit2=LONG,
    debt_days=INT,
)
BRAND_PARAMS = StructType([*record(brand=TEXT, engine=TEXT), *BRAND_LIMITS])

SCHEMAS = {
    "operators": record(
        oper_id=LONG,
        code=TEXT,
        name=TEXT,
        type=INT,
        entity_type=TEXT,
        kafka_send_status=INT,
        properties=ArrayType(record(property_key=TEXT, value=TEXT)),
        brand_params=ArrayType(BRAND_PARAMS),
        aid_bins=ArrayType(record(aid_bin=TEXT, brand=TEXT)),
        terminals=ArrayType(record(id=TEXT, last_call_dttm=TIMESTAMP)),
    ),
    "monitor_config": record(
        section=TEXT,
        operid=LONG,
        opertype=INT,
        clearing_enabled=TEXT,
        from_hour=INT,
        to_hour=INT,
        tap_enabled=TEXT,
        tap_age_minutes=INT,
        mintaps=INT,
        escalate_payment_tosend=BOOLEAN,
        escalate_clearing_tosend=BOOLEAN,
    ),
    "clearing_day": record(
        cld_id=TEXT, oper_id=LONG, business_date=DATE, clearing_stage=TEXT, sequence=INT
    ),
    "card_token": record(
        id=LONG,
        token=TEXT,
        oper_id=LONG,
        masked_pan=TEXT,
        par_reader=TEXT,
        last_ok_auth=TIMESTAMP,
        kafka_send_status=INT,
    ),
    "tap": record(
        tapid=TEXT,
        oper_id=LONG,
        token=TEXT,
        term_id=TEXT,
        term_dttm=TIMESTAMP,
        server_dttm=TIMESTAMP,
        par=TEXT,
        masked_pan=TEXT,
        kafka_send_status=INT,
    ),
    "tap_temp": record(tapid=TEXT, oper_id=LONG, server_dttm=TIMESTAMP),
    "pay_window": record(
        pwid=LONG,
        oper_id=LONG,
        token=TEXT,
        token_id=LONG,
        vs=TEXT,
        stage=TEXT,
        brand_proc=TEXT,
        currency=TEXT,
        amount_to_settle=LONG,
        amount_settled=LONG,
        open_dttm=TIMESTAMP,
        open_tap=TEXT,
        last_tap=TEXT,
        kafka_send_status=INT,
    ),
    "auth_tx": record(
        uuid=TEXT,
        pay_window_id=LONG,
        oper_id=LONG,
        token=TEXT,
        vs=TEXT,
        term_id=TEXT,
        operation=TEXT,
        resp_code=INT,
        resp_type=TEXT,
        resp_message=TEXT,
        resp_core=TEXT,
        brand=TEXT,
        rrn=TEXT,
        amount=LONG,
        timestmp=TIMESTAMP,
        kafka_send_status=INT,
    ),
    "ticket_result": record(tap_id=TEXT, clearing_id=TEXT, kafka_send_status=INT),
    "clearing_item": record(
        cldi_id=TEXT,
        clearing_day_id=TEXT,
        business_date=DATE,
        paywindow_id=LONG,
        token=TEXT,
        vs=TEXT,
        clearing_stage=TEXT,
    ),
    "stoplist_inc": record(oper_id=LONG, token=TEXT, dttm=TIMESTAMP, type=INT),
    "file_lines": record(file=TEXT, line_no=LONG, folder=TEXT, oper_id=LONG, line=TEXT),
    "tx_to_send": record(
        operator_id=LONG,
        token=TEXT,
        terminal_id=TEXT,
        masked_pan=TEXT,
        tx_dttm=TIMESTAMP,
        tx_transport_data=TEXT,
        status=TEXT,
        status_message=TEXT,
        sent_count=INT,
        sent_dttm=TIMESTAMP,
        country_code=TEXT,
    ),
    "registration": record(reg_id=LONG, merchant_code=TEXT, created=TIMESTAMP),
    "card_range": record(range_low=TEXT, range_high=TEXT, brand=TEXT),
    "card_prefix": record(prefix=TEXT, brand=TEXT),
    "card_sketch": record(oper_id=LONG, day=DATE, sketch=BinaryType()),
    "audit_record": record(audit_id=LONG, oper_id=LONG, dttm=TIMESTAMP),
    "range_lines": record(file=TEXT, line_no=LONG, delivery_date=DATE, line=TEXT),
}

# The key column of each large table.
KEY_COLUMNS = {
    "card_token": "id",
    "tap": "tapid",
    "pay_window": "pwid",
    "auth_tx": "uuid",
    "clearing_item": "cldi_id",
}

# Large tables that may contain duplicate rows.
TABLES_WITH_DUPLICATES = ("tap", "tap_temp", "ticket_result", "stoplist_inc")

# The date or timestamp column of each fact table.
TIME_COLUMNS = {
    "tap": "server_dttm",
    "pay_window": "open_dttm",
    "auth_tx": "timestmp",
    "clearing_item": "business_date",
    "stoplist_inc": "dttm",
}

# The partition column of a fact table that is partitioned by the date of its time column.
DAY_PARTITION_COLUMN = "stored_day"
# The placeholder for null in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
