-- Each run's log in one row, ranked within its model.
WITH summaries AS (
    SELECT run_id, model_name, version,
        len(epochs) AS total_epochs,
        if(isfinite(epochs[-1].train_loss), epochs[-1].train_loss, NULL) AS final_train_loss,
        list_min([e.val_loss FOR e IN epochs IF isfinite(e.val_loss)]) AS lowest_val_loss,
        coalesce(list_sum([e.epoch_time_s FOR e IN epochs IF isfinite(e.epoch_time_s)]), 0) / 60
            AS training_time_min
    FROM model_versions
)
SELECT *,
    row_number() OVER (
        PARTITION BY model_name ORDER BY lowest_val_loss NULLS LAST, version DESC
    ) AS rank
FROM summaries
