SELECT valid_requests.*, type_name
FROM valid_requests JOIN agent_types ON id = type_id
