SELECT
    region_code, region_name, day_utc, method, actual_mw, prediction_mw,
    abs(prediction_mw - actual_mw) AS abs_error_mw,
    abs_error_mw / actual_mw AS relative_error
FROM unpivot_forecasts
