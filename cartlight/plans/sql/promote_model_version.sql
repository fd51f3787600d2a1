-- Every version's stage before and after promoting each model's newest.
WITH marked AS (
    SELECT *, version = max(version) OVER (PARTITION BY model_name) AS is_target
    FROM model_versions
)
SELECT model_name, version, run_id,
    stage AS old_stage,
    CASE
        WHEN is_target THEN 'Production' WHEN stage = 'Production' THEN 'Archived' ELSE stage
    END AS new_stage,
    is_target
FROM marked
