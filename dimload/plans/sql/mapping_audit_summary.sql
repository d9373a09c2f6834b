SELECT count(*) AS total_mappings, count(*) FILTER (WHERE len(issues) > 0 OR len(warnings) > 0) AS with_findings,
       count(*) FILTER (WHERE len(issues) > 0) AS with_issues, CAST(coalesce(sum(len(issues)), 0) AS BIGINT) AS issue_count,
       CAST(coalesce(sum(len(warnings)), 0) AS BIGINT) AS warning_count, count(*) FILTER (WHERE requires_review) AS review_count
FROM audited
