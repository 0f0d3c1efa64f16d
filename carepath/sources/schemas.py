"""Declared schemas of the extract tables.

Loads read with these schemas instead of inferring them, so a file whose
columns drift fails loudly instead of changing a report's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENT = _schema(
    ("department_id", L), ("department_name", S), ("specialty", S), ("location_id", L),
    ("location_name", S), ("service_area_id", L), ("facility_id", L))

PROVIDER = _schema(
    ("provider_id", S), ("provider_name", S), ("first_name", S), ("last_name", S),
    ("provider_type", S), ("clinician_title", S), ("referral_source", S), ("user_id", S),
    ("department_id", L))

PROCEDURE_CODE = _schema(
    ("procedure_id", L), ("cpt_code", S), ("description", S), ("is_active", S),
    ("report_group", S), ("lab_category", S), ("list_price", MONEY))

PATIENT = _schema(
    ("patient_id", S), ("mrn", S), ("patient_name", S), ("birth_date", D), ("sex", S),
    ("is_valid", S), ("registries", T.ArrayType(S)), ("account_id", L))

ENCOUNTER = _schema(
    ("encounter_id", L), ("patient_id", S), ("contact_date", D), ("appt_time", TS),
    ("date_order", T.DoubleType()), ("enc_type_code", I), ("visit_type", S),
    ("appt_status_code", I), ("appt_status", S), ("department_id", L), ("provider_id", S),
    ("flowsheet_data_id", S), ("updated_at", TS))

CHARGE = _schema(
    ("transaction_id", L), ("encounter_id", L), ("patient_id", S), ("account_id", L),
    ("procedure_id", L), ("cpt_code", S), ("modifier_1", S), ("modifier_2", S),
    ("modifier_3", S), ("modifier_4", S), ("quantity", I), ("amount", MONEY),
    ("service_date", D), ("post_date", D), ("posted_at", TS), ("void_date", D),
    ("facility_id", L), ("service_area_id", L), ("department_id", L),
    ("serv_provider_id", S), ("billing_provider_id", S), ("user_id", S),
    ("batch_number", L), ("visit_number", S), ("statement_status", I),
    ("diagnosis_codes", T.ArrayType(S)))

LEDGER_LINE = _schema(
    ("line_id", L), ("transaction_id", L), ("account_id", L), ("patient_id", S),
    ("service_date", D), ("post_date", D), ("cpt_code", S), ("plan_id", L), ("plan_name", S),
    ("payer_id", L), ("payer_name", S), ("detail_type", S), ("transaction_type", S),
    ("amount", MONEY), ("patient_amount", MONEY), ("insurance_amount", MONEY),
    ("charge_amount", MONEY), ("payment_amount", MONEY), ("adjustment_amount", MONEY),
    ("insurance_paid", MONEY), ("self_paid", MONEY))

FLOWSHEET_VALUE = _schema(
    ("inpatient_data_id", S), ("record_id", S), ("record_date", D), ("line", I),
    ("measure_id", S), ("measure_name", S), ("value", S), ("is_accepted", S),
    ("user_id", S), ("recorded_time", TS))

LAB_RESULT = _schema(
    ("order_id", L), ("parent_order_id", L), ("patient_id", S), ("encounter_id", L),
    ("procedure_id", L), ("description", S), ("lab_status_code", I), ("lab_status", S),
    ("is_abnormal", S), ("specimen_taken_date", D), ("result_time", TS),
    ("result_kind", S), ("result", S))

ACCESS_SNAPSHOT = _schema(
    ("provider_id", S), ("department_id", L), ("config_id", L), ("config_name", S),
    ("search_time", TS), ("days_wait", I))

INCOME_HISTORY = _schema(
    ("account_id", L), ("effective_date", D), ("income", MONEY), ("family_size", I),
    ("poverty_pct", T.DecimalType(9, 2)), ("entered_by", S))

OB_RECORD = _schema(
    ("record_kind", S), ("person_id", S), ("encounter_ref", S), ("pregnancy_number", I),
    ("hospital", S), ("outcome", S), ("fetus_sex", S), ("fetus_weight", S),
    ("labor_induction", S), ("recorded_date", D))

SCHEDULE_SLOT = _schema(
    ("slot_id", L), ("provider_id", S), ("department_id", L), ("config_id", L), ("slot_time", TS),
    ("opened_at", TS), ("taken_at", TS))

MISSED_APPOINTMENT = _schema(
    ("encounter_id", L), ("recorded_at", TS), ("reason_code", I), ("reason", S), ("ended_by", S))

PAYMENT_EXTRACT = _schema(
    ("row_id", L), ("transaction_ref", S), ("payer_name", S), ("paid_date", S), ("paid_amount", S))

SCHEMAS: dict[str, T.StructType] = {
    "department": DEPARTMENT,
    "provider": PROVIDER,
    "procedure_code": PROCEDURE_CODE,
    "patient": PATIENT,
    "encounter": ENCOUNTER,
    "charge": CHARGE,
    "ledger_line": LEDGER_LINE,
    "flowsheet_value": FLOWSHEET_VALUE,
    "lab_result": LAB_RESULT,
    "access_snapshot": ACCESS_SNAPSHOT,
    "income_history": INCOME_HISTORY,
    "ob_record": OB_RECORD,
    "schedule_slot": SCHEDULE_SLOT,
    "missed_appointment": MISSED_APPOINTMENT,
    "payment_extract": PAYMENT_EXTRACT,
}
