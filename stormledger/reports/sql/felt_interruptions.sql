SELECT * FROM interruption_fact WHERE consumers > 0 AND ended_at > started_at
