"""Each report equals its reference SQL, run by DuckDB on the same batches.

Run on the regular tables and on the small copy with extra NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import as_multiset, duck_for
from wardbook.plans import audits, contacts, occupancy, reports, views

CASES = {
    "peak_room_occupancy": (occupancy.peak_room_occupancy, occupancy.PEAK_ROOM_OCCUPANCY_SQL),
    "readmissions": (occupancy.readmissions, occupancy.READMISSIONS_SQL),
    "monthly_report": (occupancy.monthly_report, occupancy.MONTHLY_REPORT_SQL),
    "doctor_network": (contacts.doctor_network, contacts.DOCTOR_NETWORK_SQL),
    "frequent_critical_cases_sql": (views.frequent_critical_cases_sql,
                                    reports.FREQUENT_CRITICAL_CASES_SQL),
    "occupied_rooms": (reports.occupied_rooms, reports.OCCUPIED_ROOMS_SQL),
    "direct_reports": (reports.direct_reports, reports.DIRECT_REPORTS_SQL),
    "headcount_by_rank": (reports.headcount_by_rank, reports.HEADCOUNT_BY_RANK_SQL),
    "common_equipment_types": (reports.common_equipment_types,
                               reports.COMMON_EQUIPMENT_TYPES_SQL),
    "types_bought_in_both_years": (reports.types_bought_in_both_years,
                                   reports.TYPES_BOUGHT_IN_BOTH_YEARS_SQL),
    "widest_room_access": (reports.widest_room_access, reports.WIDEST_ROOM_ACCESS_SQL),
    "room_service_limit_audit": (reports.room_service_limit_audit,
                                 reports.ROOM_SERVICE_LIMIT_AUDIT_SQL),
    "display_names": (reports.display_names, reports.DISPLAY_NAMES_SQL),
    "insurance_by_patient": (reports.insurance_by_patient, reports.INSURANCE_BY_PATIENT_SQL),
    "admissions_per_patient": (reports.admissions_per_patient,
                               reports.ADMISSIONS_PER_PATIENT_SQL),
    "scheduled_visits": (reports.scheduled_visits, reports.SCHEDULED_VISITS_SQL),
    "repeat_doctors_all_patients": (reports.repeat_doctors_all_patients,
                                    reports.REPEAT_DOCTORS_ALL_PATIENTS_SQL),
    "critical_cases": (reports.critical_cases, reports.CRITICAL_CASES_SQL),
    "critical_cases_by_admission": (reports.critical_cases_by_admission,
                                    reports.CRITICAL_CASES_BY_ADMISSION_SQL),
    "frequent_critical_cases": (reports.frequent_critical_cases,
                                reports.FREQUENT_CRITICAL_CASES_SQL),
    "doctors_load": (reports.doctors_load, reports.DOCTORS_LOAD_SQL),
    "doctors_load_with_idle": (reports.doctors_load_with_idle,
                               reports.DOCTORS_LOAD_WITH_IDLE_SQL),
    "overloaded_doctors": (reports.overloaded_doctors, reports.OVERLOADED_DOCTORS_SQL),
    "critical_case_comments": (reports.critical_case_comments,
                               reports.CRITICAL_CASE_COMMENTS_SQL),
    "patient_history": (reports.patient_history, reports.PATIENT_HISTORY_SQL),
    "shift_months": (reports.shift_stay_months, reports.SHIFT_MONTHS_SQL),
    "normalize_dates": (reports.normalize_dates, reports.NORMALIZE_DATES_SQL),
    "scan_admissions": (reports.scan_admissions, reports.SCAN_ADMISSIONS_SQL),
    "check_not_null": (audits.check_not_null, audits.CHECK_NOT_NULL_SQL),
    "check_types": (audits.check_types, audits.CHECK_TYPES_SQL),
    "check_domains": (audits.check_domains, audits.CHECK_DOMAINS_SQL),
    "check_foreign_keys": (audits.check_foreign_keys, audits.CHECK_FOREIGN_KEYS_SQL),
    "check_primary_keys": (audits.check_primary_keys, audits.CHECK_PRIMARY_KEYS_SQL),
    "audit_all_tables": (audits.audit_all_tables, audits.AUDIT_ALL_TABLES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    want = duck_for(folder).execute(sql).fetchall()
    assert len(got.columns) == len(want[0]) if want else True
    assert as_multiset(got.collect()) == as_multiset(want)
    assert want, f"{name} is empty on {folder}; the comparison would be vacuous"



@pytest.mark.parametrize("name", ["schedule_followups", "icu_followups", "prior_doctors"])
def test_followup_rules_match_sql(spark, folder, name):
    from wardbook.plans import followups

    job = getattr(followups, name)
    sql = getattr(followups, f"{name.upper()}_SQL")
    want = duck_for(folder).execute(sql).fetchall()
    assert want
    assert as_multiset(job(spark, folder).collect()) == as_multiset(want)


LOAD_CASES = {
    "load_patients": "LOAD_PATIENTS_SQL", "load_doctors": "LOAD_DOCTORS_SQL",
    "load_rooms": "LOAD_ROOMS_SQL", "load_equipment_types": "LOAD_EQUIPMENT_TYPES_SQL",
    "load_equipment": "LOAD_EQUIPMENT_SQL", "load_admissions": "LOAD_ADMISSIONS_SQL",
    "load_stays": "LOAD_STAYS_SQL", "load_examinations": "LOAD_EXAMINATIONS_SQL",
}


@pytest.mark.parametrize("name", sorted(LOAD_CASES))
def test_load_jobs_match_sql(spark, folder, name, tmp_path):
    from wardbook.plans import loads

    table = {"load_patients": "patient", "load_doctors": "doctor", "load_rooms": "room",
             "load_equipment_types": "equipment_type", "load_equipment": "equipment",
             "load_admissions": "admission", "load_stays": "stay_in",
             "load_examinations": "examine"}[name]
    got = loads.Loader(spark, folder, str(tmp_path)).decisions(table)
    want = duck_for(folder).execute(getattr(loads, LOAD_CASES[name])).fetchall()
    assert want and any(not r[-3] for r in want)
    assert as_multiset(got.collect()) == as_multiset(want)


WRITING_CASES = {
    "validate_equipment_age": ("rules", "validate_equipment_age", "VALIDATE_EQUIPMENT_AGE_SQL"),
    "validate_supervisors": ("rules", "validate_supervisors", "VALIDATE_SUPERVISORS_SQL"),
    "limit_room_services": ("rules", "limit_room_services", "LIMIT_ROOM_SERVICES_SQL"),
    "upsert_admissions": ("payments", "upsert_admissions", "UPSERT_ADMISSIONS_SQL"),
    "upsert_admissions_new_basis": ("payments", "upsert_admissions_new_basis",
                                    "UPSERT_ADMISSIONS_NEW_BASIS_SQL"),
    "apply_payment_updates": ("payments", "apply_payment_updates", "APPLY_PAYMENT_UPDATES_SQL"),
    "load_room_services": ("loads", "load_room_services", "LOAD_ROOM_SERVICES_SQL"),
    "build_admission_snapshot": ("payments", "build_admission_snapshot",
                                 "BUILD_ADMISSION_SNAPSHOT_SQL"),
    "insurance_by_patient_rules_on": ("payments", "insurance_by_patient_rules_on",
                                      "INSURANCE_BY_PATIENT_RULES_ON_SQL"),
    "reporting_chain": ("staff", "reporting_chain", "REPORTING_CHAIN_SQL"),
    "headcount_under_manager": ("staff", "headcount_under_manager",
                                "HEADCOUNT_UNDER_MANAGER_SQL"),
}


@pytest.mark.parametrize("name", sorted(WRITING_CASES))
def test_rules_and_payments_match_sql(spark, folder, name):
    import importlib

    module, job, sql = WRITING_CASES[name]
    mod = importlib.import_module(f"wardbook.plans.{module}")
    got = getattr(mod, job)(spark, folder)
    want = duck_for(folder).execute(getattr(mod, sql)).fetchall()
    assert want
    assert as_multiset(got.collect()) == as_multiset(want)
