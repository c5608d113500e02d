-- Epoch milliseconds as timestamps with and without the milliseconds.
SELECT ts, epoch_ms(ts) AS start_time_ms, epoch_ms((ts // 1000) * 1000) AS start_time_s FROM listen_log
