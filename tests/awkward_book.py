"""A test loan book with edge cases for every rule. All data, including malformed JSON, is synthetic."""

import random
from datetime import date, datetime, timedelta

CUSTOMERS = [f"C{number}" for number in range(60)] + [
    "c1",
    "C1 ",
    "",
    "Ç",
    "\U0001f3e6",
    "Ｃ",
]
APPLICATIONS = [f"A{number}" for number in range(420)] + ["a1", "A1 ", ""]
INDUSTRIES = [
    "Retail",
    "Retail",
    "retail",
    " Retail",
    "Hospitality",
    "Technology",
    "Énergie",
    "",
]
STATES = ["NSW", "NSW", " nsw ", "NSW\t", "VIC", "Vic", "QLD", ""]
PRODUCTS = [
    "Term Loan",
    "Term Loan",
    "term loan",
    "Line of Credit",
    "Line of Credit ",
    "Lease",
    "",
]
SCORES = [300, 549, 550, 649, 650, 700, 749, 750, 800, 950]
AMOUNTS = [
    -5_000,
    0,
    0.01,
    800,
    10_000,
    10_000,
    99_999.99,
    100_000,
    1_000_000,
    2_500_000.5,
]
DURATIONS = [0, 5, 15, 1_005, 2_345, 60_000, 60_000, 60_001]
MESSAGES = [
    '{"description": "Scan \\"all\\" \\u2265 10\\nrows"}',
    '{"description": {"text": "nested", "steps": [1, 2]}}',
    '{"description": null}',
    '{"description": "null"}',
    '{"description": 7}',
    '{"Description": "capitalised"}',
    '{"inner": {"description": "deep"}}',
    '{"description": "cut off", "step": ',
    '{"description": "trailed"} and more',
    "{'description': 'single quotes'}",
    '[{"description": "in a list"}]',
    "",
]


def generate_edge_case_tables(seed=7):
    """Generate rows for all eight source tables, keyed by table name."""
    rng = random.Random(seed)
    dates = [date(2022, 1, 1) + timedelta(rng.randrange(912)) for _ in range(80)]
    dates += [
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 6, 1),
        date(2024, 6, 30),
    ] * 4
    timestamps = [datetime(day.year, day.month, day.day) for day in dates]
    window_start = datetime(2024, 6, 29)
    start_times = [
        window_start + timedelta(seconds=s)
        for s in (-1, 0, 0, 3_599, 3_600, 9_000, 180_000)
    ]
    warehouses = ["LENDING_WH"] * 6 + ["lending_wh", "OTHER_WH"]

    def add_skew(ids):
        """Repeat the first ID so that it makes up about a third of the list."""
        return ids + ids[:1] * (len(ids) // 2)

    def generate_rows(count, non_nullable=(), **choices):
        def sample_value(column):
            return (
                rng.choice(choices[column])
                if column in non_nullable or rng.random() > 0.07
                else None
            )

        return [
            {column: sample_value(column) for column in choices} for _ in range(count)
        ]

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    def add_ids(rows, id_column, make_id):
        return [{id_column: make_id(index), **row} for index, row in enumerate(rows)]

    customers = generate_rows(
        200,
        customer_id=add_skew(CUSTOMERS),
        business_name=["Acme", "acme", "Zürich Pty", " ", "\U0001f3e6", "Ａ"],
        abn=["12345678901"] * 6
        + ["１２３４５６７８９０１", "eleven char", "123", "12 345 678 901"],
        industry=INDUSTRIES,
        state=STATES,
        annual_revenue=[
            -1,
            0,
            499_999.99,
            500_000,
            2_000_000,
            10_000_000,
            9_999_999_999_999.99,
        ],
        employees=[0, 4, 5, 19, 20, 99, 100],
        years_in_business=[0, 3, 35],
        registration_date=dates,
        created_at=timestamps[:3],
    )
    applications = generate_rows(
        500,
        application_id=APPLICATIONS,
        customer_id=add_skew(CUSTOMERS) + ["unknown"],
        application_date=dates,
        loan_amount=AMOUNTS,
        loan_product=PRODUCTS,
        loan_term_months=[0, 12, 60, 300],
        interest_rate=[0, 4.5, 7.25, 11.01],
        purpose=["Stock", ""],
        status=["Approved"] * 7
        + ["Pending", "Pending", "Declined", "Withdrawn", "approved"],
        decision_date=dates,
        created_at=timestamps,
    )
    assessments = generate_rows(
        600,
        assessment_id=[f"R{number}" for number in range(900)],
        application_id=add_skew(APPLICATIONS) + ["unknown"],
        assessment_date=dates,
        credit_score=SCORES,
        risk_tier=["Low", "Medium", "High", "Very High", "HIGH"],
        debt_service_ratio=[0, 1.5, 5],
        collateral_value=AMOUNTS,
        assessor_id=["S1", ""],
        model_version=["v1.0", "v2.0", "V2.0"],
        created_at=timestamps,
    )
    transactions = generate_rows(
        5_000,
        transaction_id=[f"T{number}" for number in range(3_000)],
        loan_id=add_skew(APPLICATIONS + APPLICATIONS[:80] * 5) + ["unknown"],
        customer_id=add_skew(CUSTOMERS) + ["unknown"],
        transaction_date=dates,
        amount=[
            -1,
            0,
            0.01,
            1,
            999.99,
            1_000,
            2_000,
            10_000,
            19_999.99,
            100_000,
            300_000,
        ],
        transaction_type=["Repayment"] * 4
        + ["Late Fee"] * 3
        + ["late fee", "Interest", "Fee"],
        status=["Completed"] * 5 + ["Pending", "Failed", "FAILED"],
        payment_method=["BPAY", ""],
        created_at=timestamps,
    )
    requests = generate_rows(
        150,
        customer_id=add_skew(CUSTOMERS) + ["unknown"] * 20,
        loan_amount=AMOUNTS,
        loan_product=PRODUCTS + ["TERM LOAN", "Mortgage"],
        industry=INDUSTRIES + ["ÉNERGIE ", "Mining"],
        state=STATES,
        credit_score=SCORES,
    )
    queries = generate_rows(
        120,
        non_nullable=("execution_status", "start_time"),
        query_type=["SELECT", "select", "INSERT"],
        query_text=["", "select 1", "select\n'" + "\U0001f3e6" * 90 + "'"],
        execution_status=["SUCCESS"] * 5 + ["FAIL", "success"],
        warehouse_name=warehouses,
        warehouse_size=["Small", "Large"],
        start_time=start_times,
        total_elapsed_time=DURATIONS,
        compilation_time=DURATIONS,
        execution_time=DURATIONS,
        queued_overload_time=DURATIONS,
        bytes_scanned=[0, 131_072, 262_144, 10**13],
        rows_produced=[0, 1],
        partitions_scanned=[0, 16, 23, 40, 64, 65],
        partitions_total=[0, 80, 80, 100, 10**9],
        bytes_spilled_to_local_storage=[0] * 9 + [1],
        bytes_spilled_to_remote_storage=[0] * 40 + [1],
    )
    insights = generate_rows(
        60,
        non_nullable=("query_id", "start_time", "insight_type_id"),
        query_id=["Q1", "Q2"],
        start_time=start_times,
        insight_type_id=["SCAN", "JOIN"],
        insight_topic=["Pruning"],
        is_opportunity=[True, True, False],
        message=MESSAGES,
        suggestions=[[], [None, "second"], ["first", "second"]],
        total_elapsed_time=[5, 1_005],
    )
    readings = generate_rows(
        60,
        non_nullable=("start_time", "warehouse_name"),
        start_time=start_times + [window_start + timedelta(hours=7)],
        warehouse_name=warehouses,
        credits_used=[0, 0.00005, 0.000049999, 1.25],
    )
    return {
        "raw_customers": add_duplicates(customers),
        "raw_loan_applications": add_duplicates(applications),
        "raw_risk_assessments": add_duplicates(assessments),
        "raw_transactions": add_duplicates(transactions),
        "advisor_requests": add_ids(add_duplicates(requests), "request_id", int),
        "query_history": add_ids(add_duplicates(queries), "query_id", "Q{}".format),
        "query_insights": add_duplicates(insights),
        "metering_history": add_duplicates(readings),
    }
