SELECT specialty, date_trunc('month', appointmentdate)::DATE AS visit_month, count(*) AS booked,
    count(*) FILTER (status = 'Completed') AS completed,
    count(*) FILTER (status = 'Cancelled') AS cancelled,
    count(*) FILTER (status = 'No-show') AS no_shows,
    no_shows / nullif(completed + no_shows, 0) AS no_show_rate
FROM warehouse_appointments
GROUP BY specialty, visit_month
