-- The usable rows of the prediction log, with their loss.
SELECT * REPLACE (probability::DOUBLE AS probability),
       if(logit > 40, logit::DOUBLE, ln(1 + exp(logit::DOUBLE))) - label * logit::DOUBLE AS row_loss
FROM prediction_log
WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND isfinite(logit)
