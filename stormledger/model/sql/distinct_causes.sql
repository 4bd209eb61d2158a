-- The cause dimension without its id, whose values carry no meaning.
SELECT DISTINCT origin, cause_type, cause_group, cause_detail FROM split_causes
