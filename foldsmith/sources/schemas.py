"""Input table schemas. Declaring them avoids schema inference jobs and catches upstream schema changes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
CLOCK_TIME = TimestampNTZType()


def _build_schema(*groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in groups
            for name in names.split()
        ]
    )


def drop_fields(schema: StructType, *columns: str) -> StructType:
    return StructType([field for field in schema if field.name not in columns])


SCHEMAS = {
    "applications": _build_schema(
        (BIGINT, "sk_id_curr"),
        (INT, "target"),
        (
            STRING,
            "name_contract_type code_gender flag_own_car flag_own_realty name_type_suite",
        ),
        (
            STRING,
            "name_income_type name_education_type name_family_status occupation_type organization_type",
        ),
        (
            DOUBLE,
            "cnt_children cnt_fam_members amt_income_total amt_credit amt_annuity amt_goods_price",
        ),
        (
            DOUBLE,
            "region_population_relative days_birth days_employed days_registration days_id_publish",
        ),
        (
            DOUBLE,
            "days_last_phone_change own_car_age ext_source_1 ext_source_2 ext_source_3",
        ),
        (
            DOUBLE,
            "apartments_avg livingarea_avg obs_30_cnt_social_circle def_30_cnt_social_circle",
        ),
        (DOUBLE, "amt_req_credit_bureau_qrt amt_req_credit_bureau_year"),
        (INT, "region_rating_client_w_city"),
        (
            INT,
            "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
        ),
        (INT, " ".join(f"flag_document_{number}" for number in range(2, 22))),
    ),
    "bureau_loans": _build_schema(
        (BIGINT, "sk_id_bureau sk_id_curr"),
        (STRING, "credit_active credit_currency credit_type"),
        (
            DOUBLE,
            "days_credit days_credit_enddate days_enddate_fact days_credit_update credit_day_overdue",
        ),
        (
            DOUBLE,
            "cnt_credit_prolong amt_annuity amt_credit_max_overdue amt_credit_sum amt_credit_sum_debt",
        ),
        (DOUBLE, "amt_credit_sum_limit amt_credit_sum_overdue"),
    ),
    "bureau_balances": _build_schema(
        (BIGINT, "sk_id_bureau"), (INT, "months_balance"), (STRING, "status")
    ),
    "previous_applications": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (
            DOUBLE,
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price rate_down_payment",
        ),
        (
            DOUBLE,
            "cnt_payment days_decision days_first_drawing days_first_due days_last_due_1st_version",
        ),
        (DOUBLE, "days_last_due days_termination"),
        (INT, "hour_appr_process_start sellerplace_area"),
        (
            STRING,
            "name_contract_status name_contract_type code_reject_reason weekday_appr_process_start",
        ),
        (
            STRING,
            "flag_last_appl_per_contract name_type_suite name_cash_loan_purpose name_payment_type",
        ),
        (
            STRING,
            "name_client_type name_goods_category name_portfolio name_product_type channel_type",
        ),
        (STRING, "name_seller_industry name_yield_group product_combination"),
    ),
    "pos_balances": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (INT, "months_balance"),
        (DOUBLE, "cnt_instalment cnt_instalment_future"),
        (INT, "sk_dpd sk_dpd_def"),
        (STRING, "name_contract_status"),
    ),
    "installment_payments": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (
            DOUBLE,
            "num_instalment_version num_instalment_number days_instalment days_entry_payment",
        ),
        (DOUBLE, "amt_instalment amt_payment"),
    ),
    "card_balances": _build_schema(
        (BIGINT, "sk_id_prev sk_id_curr"),
        (INT, "months_balance"),
        (
            DOUBLE,
            "amt_balance amt_credit_limit_actual amt_inst_min_regularity amt_payment_current",
        ),
        (
            DOUBLE,
            "amt_payment_total_current amt_receivable_principal amt_recivable amt_total_receivable",
        ),
        (
            DOUBLE,
            "amt_drawings_current amt_drawings_atm_current amt_drawings_other_current",
        ),
        (
            DOUBLE,
            "amt_drawings_pos_current cnt_drawings_current cnt_drawings_atm_current",
        ),
        (
            DOUBLE,
            "cnt_drawings_other_current cnt_drawings_pos_current cnt_instalment_mature_cum",
        ),
        (INT, "sk_dpd sk_dpd_def"),
        (STRING, "name_contract_status"),
    ),
    "trips": _build_schema(
        (STRING, "id"),
        (INT, "vendor_id"),
        (CLOCK_TIME, "pickup_datetime dropoff_datetime"),
        (INT, "passenger_count"),
        (DOUBLE, "pickup_longitude pickup_latitude dropoff_longitude dropoff_latitude"),
        (STRING, "store_and_fwd_flag"),
        (BIGINT, "trip_duration"),
    ),
    "trip_routes": _build_schema(
        (STRING, "id"),
        (DOUBLE, "total_distance total_travel_time"),
        (INT, "number_of_steps"),
    ),
    "passengers": _build_schema(
        (BIGINT, "passenger_id"),
        (INT, "survived pclass"),
        (STRING, "name sex"),
        (DOUBLE, "age"),
        (INT, "sibsp parch"),
        (STRING, "ticket"),
        (DOUBLE, "fare"),
        (STRING, "cabin embarked"),
    ),
    "gene_variants": _build_schema(
        (BIGINT, "id"),
        (STRING, "split gene variation"),
        (INT, "variant_class"),
        (STRING, "text"),
    ),
    "dish_images": _build_schema(
        (STRING, "img_name split"),
        (INT, "label height width"),
        (ArrayType(ShortType()), "pixels"),
    ),
    "embeddings": _build_schema(
        (BIGINT, "vec_id"), (ArrayType(FloatType()), "embedding"), (INT, "label")
    ),
}
