SELECT format('download_{}/demand_{}.json', download_id, url_encode(respondent)) AS file_path, payload AS line
FROM paged_scan
