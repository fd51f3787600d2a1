SELECT model_name, version, run_id, stage,
    row_number() OVER (model ORDER BY version) AS position,
    version = max(version) OVER model AS is_latest,
    version = max(version) OVER (PARTITION BY model_name, stage) AS is_latest_in_stage,
    max(version) FILTER (stage = 'Production') OVER model AS production_version
FROM model_versions
WINDOW model AS (PARTITION BY model_name)
