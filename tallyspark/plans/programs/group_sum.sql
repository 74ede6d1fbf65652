-- with: program_rows
-- System-wide sums per faculty label.
SELECT faculty, sum(total)::BIGINT AS total, sum(men)::BIGINT AS men, sum(women)::BIGINT AS women,
       sum(not_reported)::BIGINT AS not_reported, count(*) AS n_programs
FROM clean GROUP BY faculty
