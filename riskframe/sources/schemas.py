"""Schemas of the lender's input tables. Inputs may contain extra columns, which also become features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

APPLICANT_KEY = "sk_id_curr"
BUREAU_LOAN_KEY = "sk_id_bureau"
PREVIOUS_LOAN_KEY = "sk_id_prev"
TARGET = "target"
NON_FEATURE_COLUMNS = (
    TARGET,
    APPLICANT_KEY,
    BUREAU_LOAN_KEY,
    PREVIOUS_LOAN_KEY,
    "index",
)


@dataclass(frozen=True)
class TableSchema:
    """Column types keyed by lowercase name. Jobs depend by name on the ``required`` columns only."""

    required: Mapping[str, str] = field(default_factory=dict)
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    def strict(self) -> TableSchema:
        """Return a copy of this schema with every column required."""
        return TableSchema(self.types)

    def check(self, columns: Iterable[str], source: str) -> None:
        missing_columns = sorted(set(self.required) - set(columns))
        if missing_columns:
            raise ValueError(f"{source} lacks the declared columns {missing_columns}")


def _columns_of_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


_APPLICATION_SCHEMA = TableSchema(
    _columns_of_type("bigint", APPLICANT_KEY)
    | _columns_of_type("string", "flag_own_car flag_own_realty")
    | _columns_of_type(
        "int",
        "region_rating_client region_rating_client_w_city hour_appr_process_start",
    )
    | _columns_of_type(
        "double",
        "days_birth days_employed amt_income_total amt_credit amt_annuity cnt_fam_members",
    )
    | _columns_of_type(
        "double",
        "obs_30_cnt_social_circle obs_60_cnt_social_circle amt_req_credit_bureau_qrt",
    ),
    _columns_of_type(
        "string",
        "contract_kind income_kind education_level household_kind housing_kind",
    )
    | _columns_of_type("string", "occupation employer_sector")
    | _columns_of_type(
        "bigint", "cnt_children months_at_address days_id_issued flag_mobile"
    )
    | _columns_of_type("double", "amt_goods_price car_age_years home_area_index")
    | _columns_of_type("double", "ext_score_1 ext_score_2 ext_score_3 new_check_score"),
)

SCHEMAS = {
    "application_train": TableSchema(
        {**_APPLICATION_SCHEMA.required, TARGET: "int"}, _APPLICATION_SCHEMA.optional
    ),
    "application_test": _APPLICATION_SCHEMA,
    "bureau": TableSchema(
        _columns_of_type("bigint", "sk_id_bureau sk_id_curr")
        | _columns_of_type("string", "credit_active")
        | _columns_of_type(
            "double",
            "days_credit days_credit_enddate days_enddate_fact days_credit_update",
        )
        | _columns_of_type(
            "double",
            "credit_day_overdue cnt_credit_prolong amt_credit_max_overdue amt_credit_sum",
        )
        | _columns_of_type(
            "double",
            "amt_credit_sum_debt amt_credit_sum_overdue amt_credit_sum_limit amt_annuity",
        ),
        _columns_of_type("string", "credit_kind currency_code"),
    ),
    "bureau_balance": TableSchema(
        _columns_of_type("bigint", "sk_id_bureau months_balance"),
        _columns_of_type("string", "month_status"),
    ),
    "previous_application": TableSchema(
        _columns_of_type("bigint", "sk_id_prev sk_id_curr")
        | _columns_of_type(
            "double",
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price",
        )
        | _columns_of_type(
            "double",
            "hour_appr_process_start rate_down_payment days_decision cnt_payment",
        )
        | _columns_of_type(
            "double",
            "days_first_drawing days_first_due days_last_due_1st_version days_last_due",
        )
        | _columns_of_type("double", "days_termination"),
        _columns_of_type(
            "string", "product_kind decision loan_purpose sales_channel price_band"
        ),
    ),
    "pos_cash_balance": TableSchema(
        _columns_of_type(
            "bigint", "sk_id_curr sk_id_prev months_balance sk_dpd sk_dpd_def"
        ),
        _columns_of_type("double", "instalments_left")
        | _columns_of_type("string", "contract_status"),
    ),
    "installments_payments": TableSchema(
        _columns_of_type("bigint", "sk_id_curr sk_id_prev")
        | _columns_of_type(
            "double", "num_instalment_version days_instalment days_entry_payment"
        )
        | _columns_of_type("double", "amt_instalment amt_payment"),
        _columns_of_type("bigint", "instalment_no"),
    ),
    "credit_card_balance": TableSchema(
        _columns_of_type("bigint", "sk_id_curr sk_id_prev")
        | _columns_of_type("double", "amt_drawings_atm_current amt_drawings_current"),
        _columns_of_type("bigint", "months_balance cnt_drawings sk_dpd")
        | _columns_of_type("double", "amt_owed amt_card_limit amt_min_due amt_paid")
        | _columns_of_type("string", "contract_status"),
    ),
}

LOAN_TABLES = tuple(SCHEMAS)
APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = tuple(name for name in LOAN_TABLES if name not in APPLICATION_TABLES)
TRAINING_TABLES = ("application_train", *HISTORY_TABLES)
