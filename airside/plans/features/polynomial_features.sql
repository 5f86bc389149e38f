SELECT flight_id, [1e0] || x || flatten([[x[i] * x[j] FOR j IN range(i, 15)] FOR i IN range(1, 15)]) AS terms
FROM (SELECT flight_id, [coalesce(v, 0) FOR v IN list_value(*COLUMNS('_30d_'))] AS x FROM ${rolling_features})
