-- Where early stopping ends each run, found epoch by epoch.
WITH RECURSIVE walk AS (
    SELECT run_id, 0::BIGINT AS epoch, 0::BIGINT AS best_epoch, 'Infinity'::DOUBLE AS best,
        false AS stopped
    FROM model_versions
    UNION ALL
    SELECT run_id, epoch + 1, if(improves, epoch + 1, best_epoch), if(improves, loss, best),
        if(improves, 0, epoch + 1 - best_epoch) >= coalesce(patience, 5)
    FROM (
        SELECT walk.*, patience,
            epochs[epoch + 1].val_loss AS loss,
            best - coalesce(min_delta, 0.0001) AS bar,
            loss < bar AND NOT isnan(bar) AS improves
        FROM walk
        JOIN model_versions USING (run_id)
        WHERE NOT stopped AND epoch < len(epochs)
    )
)
SELECT run_id,
    epoch AS epochs_run,
    best_epoch,
    if(best_epoch > 0, best, NULL) AS best_val_loss,
    stopped AS early_stopped
FROM walk
QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
