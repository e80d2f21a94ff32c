-- Distinct stay rows paired with each cohort whose inclusive age bounds hold the age.
SELECT DISTINCT v.visit_number, r.disease_id, v.discharge_date, v.patient_age, r.disease_name,
       r.category_code, r.category_name, r.second_category_code, r.second_category_name,
       r.diag_selector, r.proc_selector, r.is_need_icd10_rules, r.is_need_cm3_rules,
       r.age_start, r.age_end, r.los_start, r.los_end, r.enabled
FROM mr_visits v
JOIN disease_rules r ON v.patient_age >= r.age_start AND v.patient_age <= r.age_end
