"""Schemas of the source tables. All columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(15, 2)
RATE = DecimalType(5, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "raw_customers": _build_schema(
        customer_id=TEXT,
        business_name=TEXT,
        abn=TEXT,
        industry=TEXT,
        state=TEXT,
        annual_revenue=AMOUNT,
        employees=INT,
        years_in_business=INT,
        registration_date=DATE,
        created_at=TIME,
    ),
    "raw_loan_applications": _build_schema(
        application_id=TEXT,
        customer_id=TEXT,
        application_date=DATE,
        loan_amount=AMOUNT,
        loan_product=TEXT,
        loan_term_months=INT,
        interest_rate=RATE,
        purpose=TEXT,
        status=TEXT,
        decision_date=DATE,
        created_at=TIME,
    ),
    "raw_risk_assessments": _build_schema(
        assessment_id=TEXT,
        application_id=TEXT,
        assessment_date=DATE,
        credit_score=INT,
        risk_tier=TEXT,
        debt_service_ratio=RATE,
        collateral_value=AMOUNT,
        assessor_id=TEXT,
        model_version=TEXT,
        created_at=TIME,
    ),
    "raw_transactions": _build_schema(
        transaction_id=TEXT,
        loan_id=TEXT,
        customer_id=TEXT,
        transaction_date=DATE,
        amount=AMOUNT,
        transaction_type=TEXT,
        status=TEXT,
        payment_method=TEXT,
        created_at=TIME,
    ),
    "advisor_requests": _build_schema(
        request_id=BIGINT,
        customer_id=TEXT,
        loan_amount=AMOUNT,
        loan_product=TEXT,
        industry=TEXT,
        state=TEXT,
        credit_score=INT,
    ),
    "query_history": _build_schema(
        query_id=TEXT,
        query_type=TEXT,
        query_text=TEXT,
        execution_status=TEXT,
        warehouse_name=TEXT,
        warehouse_size=TEXT,
        start_time=TIME,
        total_elapsed_time=BIGINT,
        compilation_time=BIGINT,
        execution_time=BIGINT,
        queued_overload_time=BIGINT,
        bytes_scanned=BIGINT,
        rows_produced=BIGINT,
        partitions_scanned=BIGINT,
        partitions_total=BIGINT,
        bytes_spilled_to_local_storage=BIGINT,
        bytes_spilled_to_remote_storage=BIGINT,
    ),
    "query_insights": _build_schema(
        query_id=TEXT,
        start_time=TIME,
        insight_type_id=TEXT,
        insight_topic=TEXT,
        is_opportunity=BooleanType(),
        message=TEXT,
        suggestions=ArrayType(TEXT),
        total_elapsed_time=BIGINT,
    ),
    "metering_history": _build_schema(
        start_time=TIME,
        warehouse_name=TEXT,
        credits_used=DecimalType(18, 9),
    ),
}

RAW_TABLES = (
    "raw_customers",
    "raw_loan_applications",
    "raw_risk_assessments",
    "raw_transactions",
)
