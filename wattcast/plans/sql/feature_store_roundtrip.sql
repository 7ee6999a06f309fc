-- uses: training_features
-- The re-read feature store holds exactly the training features.
SELECT zone, ts_local, load, year FROM training_features
