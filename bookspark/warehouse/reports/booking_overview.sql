-- Headline figures of the whole warehouse. Any totals add up to them; these have the fewest rows.
SELECT
    zeroifnull(sum(bookings)) AS booking_count,
    sum(is_canceled_sum) AS cancellation_count,
    round(sum(is_canceled_sum) / sum(is_canceled_count), 4) AS cancellation_rate,
    round(round(sum(adr_sum) / sum(adr_count), 9), 2) AS avg_adr,
    round(sum(lead_time_sum) / sum(lead_time_count), 2) AS avg_lead_time,
    round(sum(total_stays_sum) / sum(total_stays_count), 2) AS avg_total_stays
FROM {totals_by_is_repeated_guest}
