-- uses: champion_feature_table, relational_features
SELECT * REPLACE (
    coalesce(prev_app_count, 0) AS prev_app_count,
    coalesce(prev_app_approved_count, 0) AS prev_app_approved_count,
    coalesce(prev_app_refused_count, 0) AS prev_app_refused_count,
    coalesce(prev_app_approval_rate, 0) AS prev_app_approval_rate,
    coalesce(prev_app_refusal_rate, 0) AS prev_app_refusal_rate,
    coalesce(prev_app_recent_application_count, 0) AS prev_app_recent_application_count,
    coalesce(inst_payment_count, 0) AS inst_payment_count,
    coalesce(inst_late_payment_count, 0) AS inst_late_payment_count,
    coalesce(inst_late_payment_rate, 0) AS inst_late_payment_rate,
    coalesce(inst_underpayment_count, 0) AS inst_underpayment_count,
    coalesce(inst_underpayment_rate, 0) AS inst_underpayment_rate,
    coalesce(inst_total_payment_amount, 0) AS inst_total_payment_amount,
    coalesce(pos_record_count, 0) AS pos_record_count,
    coalesce(pos_contract_count, 0) AS pos_contract_count,
    coalesce(pos_active_count, 0) AS pos_active_count,
    coalesce(pos_completed_count, 0) AS pos_completed_count,
    coalesce(cc_record_count, 0) AS cc_record_count,
    coalesce(bureau_balance_record_count, 0) AS bureau_balance_record_count,
    coalesce(bureau_balance_late_status_count, 0) AS bureau_balance_late_status_count,
    coalesce(bureau_balance_status_c_count, 0) AS bureau_balance_status_c_count,
    coalesce(bureau_balance_status_x_count, 0) AS bureau_balance_status_x_count,
    coalesce(bureau_balance_late_status_rate, 0) AS bureau_balance_late_status_rate
)
FROM champion_feature_table LEFT JOIN relational_features USING (sk_id_curr)
