"""What the columns of the stored tables mean. A column has the same meaning in every table."""

COLUMN_DOCS = {
    "household_id": "Household key.",
    "individual_id": "Key of the individual; the household's key, as each household has one representative.",
    "person_id": "Representative person: the household's smallest person id.",
    "snapshot_date": "Date of the snapshot this row belongs to.",
    "loaded_at": "Clock time of the run that wrote the row.",
    "weight": "Weight of the row in audience sizes.",
    "hh_weight": "Weight of the household in audience sizes.",
    "gender": "M or F from exclusive sex flags, else the second person's code.",
    "age": "Midpoint of the first set age flag in priority order.",
    "age_bucket": "1-7 bucket of the first set age flag (not a function of age).",
    "income": "Dollar midpoint of the income code.",
    "income_bucket": "Bucket of the income code.",
    "state": "State code of the representative's profile.",
    "homeowner": "1 for owners, 0 for renters.",
    "child_age_group": "Age groups of the household's children.",
    "number_of_children": "Number of children, from the first set count flag.",
    "presence_of_children": "1 if any flag tells of children.",
    "median_home_value": "Range of the home's value.",
    "vehicle_styles": "Styles of vehicles owned.",
    "categories_purchased": "Product categories the household buys from.",
    "any_category": "1 if it buys from any category.",
    "purchase_buckets": "Category and spend level pairs.",
    "channels": "Channels it buys through.",
    "payment_methods": "How it pays.",
    "is_coupon_user": "1 if it uses coupons.",
    "shopping_frequency": "How often it shops.",
    "media_labels": "Media the household uses.",
    "cord_cutter": "1 if it has given up cable television.",
    "identity": "IP address or device id, as delivered.",
    "id_type": "Kind of identity: ip, ctv, idfa or aaid.",
    "transaction_id": "Ad impression; the log may deliver it several times.",
    "campaign_id": "Campaign of the impression or conversion.",
    "partner_campaign_id": "The partner's id of the campaign that converted.",
    "has_conversion": "Whether the household converted on the campaign, at any time.",
    "event_date": "Date of the impression.",
    "segment_id": "Segment key, unique within its source.",
    "segment_source": "Feed that the segment comes from.",
    "segment_name": "Name of the segment.",
    "segment_description": "What the segment's members have in common.",
    "device_id": "Device that holds the audience.",
    "audience_name": "Audience, as delivered.",
    "hh_id": "Household key, under the name that the identity map gives it.",
    "ethnicity_code": "Ethnicity letter of the first person slot that is filled.",
    "ethnicity": "Ethnicity letter, or Unknown.",
    "education": "Highest level of education.",
    "marital_status": "Married or Single.",
    "postcode": "Postal code; not delivered yet.",
    "zip_code": "Postal code; not delivered yet.",
    "county": "County; not delivered yet.",
    "occupation_code": "Occupation letter of the first person slot that is filled.",
    "job_title_code": "Job title letter.",
    "home_ownership_code": "Owner or renter code as delivered.",
    "home_ownership": "Homeowner or Renter.",
    "income_range": "Income code as delivered.",
    "net_worth_range": "Net worth code as delivered.",
    "net_worth": "Dollar midpoint of the net worth code.",
    "net_worth_bucket": "Net worth on a coarser scale of letters.",
    "home_value_range": "Code for the value of the home.",
    "household_size": "Number of people in the household; not delivered yet.",
    "interests_general": "General interests, joined by commas.",
    "interests_reading": "Reading interests, joined by commas.",
    "interests_sports": "Sports followed or played, joined by commas.",
    "interests_travel": "Kinds of travel, joined by commas.",
    "vehicle_fuels": "Alternative fuels of vehicles owned, joined by commas.",
    "financial_health": "Score of financial health, 1 to 9.",
    "credit_cards": "Kinds of credit cards held, joined by commas.",
    "investments": "Kinds of investments held, joined by commas.",
    "maids": "Mobile ids; kept in the identity bridge, empty here.",
    "ips": "IP addresses; kept in the identity bridge, empty here.",
    "emails": "Email hashes; empty here.",
    "phones": "Phone hashes; empty here.",
    "est_grocery_usd": "Estimated yearly grocery spend in dollars.",
    "est_apparel_usd": "Estimated yearly clothing spend in dollars.",
    "est_travel_usd": "Estimated yearly travel spend in dollars.",
    "ad_unit_id": "Ad slot that was filled.",
    "event_start_time": "When the ad began to play, in UTC.",
    "event_end_time": "When the ad ended, in UTC.",
    "ip_address": "IP address that the ad was sent to.",
    "platform_group": "Kind of platform that showed the ad.",
    "placement_id": "Placement that the ad was bought for.",
    "creative_id": "The ad itself.",
    "creative_duration": "Length of the ad in seconds.",
    "revenue": "Gross revenue of the impression.",
    "net_value": "Value of the impression after fees.",
    "visitor_city": "City that the ad server derived.",
    "visitor_state_province": "State that the ad server derived; breaks ties between households.",
    "visitor_postal_code": "Postal code that the ad server derived.",
    "visitor_country": "Country that the ad server derived.",
    "site_id": "Site or app that showed the ad.",
    "raw_user_agent": "The device's own description of its software.",
    "matched_targeting_items": "Targeting rules that the viewer met.",
    "delivered_at": "When the log row arrived, in UTC.",
    "record_type": "Whether the row is a segment or a link from parent to child.",
    "segment": "Segment key of a segment row.",
    "category": "Top level of the segment's path.",
    "depth": "Number of levels in the segment's path.",
    **{f"l{i}": f"Level {i} of the segment's path." for i in range(1, 6)},
    **{f"segment_l{i}": f"Level {i} of the segment's path; only taxonomy segments have levels." for i in range(1, 6)},
    "parent_segment": "The segment one level up, on a link row.",
    "child_segment": "The segment one level down, on a link row.",
}

# What one row of each stored table is.
TABLE_DOCS = {
    "household_spine": "One row for each household, with the decoded profile of its representative person.",
    "individual_mart": "One row for each household's representative, with defaults for what is unknown.",
    "household_mart": "One row for each household, with its home, income and children.",
    "purchase_mart": "One row for each household, with what, how and how often it buys.",
    "media_mart": "One row for each household, with the media it uses.",
    "identity_bridge": "One row for each link between an address or device and a household.",
    "campaign_exposure": "One row for each ad that reached a household, and whether the household converted.",
    "taxonomy_memberships": "One row for each household, catalogue segment and type of identity that links them.",
    "device_audience_snapshot": "One row for each device and audience of the latest delivery.",
    "taxonomy_metadata": "One row for each segment of the catalogue and for each link from a segment to its parent.",
    "taxonomy_categories": "One row for each top-level category of the catalogue.",
    "persona_memberships": "One row for each household with a known persona.",
    "household_segments": "One row for each household, segment and feed that puts the household there.",
    "segment_dictionary": "One row for each segment of any feed, with its names and description.",
}
