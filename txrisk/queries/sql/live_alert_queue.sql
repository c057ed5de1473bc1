SELECT queue_rank, row_id, risk_score, type, category, amount FROM ($alert_queue)
